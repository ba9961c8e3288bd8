WITH RECURSIVE wrote AS (
    SELECT DISTINCT works.id, entry.author.id AS author_id
    FROM works, unnest(authorships) AS list(entry)
    WHERE works.id IS NOT NULL AND entry.author.id IS NOT NULL
), link AS (
    SELECT DISTINCT a.author_id, b.author_id AS other FROM wrote AS a JOIN wrote AS b USING (id)
), labelled(author_id, component_id) USING KEY (author_id) AS (
    SELECT DISTINCT author_id, author_id FROM wrote
    UNION ALL
    SELECT other, min(changed.component_id)
    FROM labelled AS changed
    JOIN link USING (author_id)
    JOIN recurring.labelled AS neighbour ON neighbour.author_id = other
    WHERE changed.component_id < neighbour.component_id
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labelled
