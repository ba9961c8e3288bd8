WITH RECURSIVE work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), affiliated AS (
    SELECT work.id, publication_year, cited_by_count, entry.author.id AS author_id, institution_id
    FROM work, unnest(authorships) AS list(entry), unnest(entry.institution_ids) AS ids(institution_id)
    WHERE institution_id IS NOT NULL
), family AS (
    SELECT id AS head, id AS member FROM institutions
    UNION
    SELECT head, id FROM family JOIN institutions ON parent_id = member
), credited AS (
    SELECT head, affiliated.* FROM family JOIN affiliated ON institution_id = member
), output AS (
    SELECT head, count(*) AS works, sum(cited_by_count) AS citations
    FROM (SELECT DISTINCT head, id, cited_by_count FROM credited)
    GROUP BY head
), staff AS (
    SELECT head, count(DISTINCT author_id) AS authors FROM credited GROUP BY head
)
SELECT
    head AS institution_id,
    family_size,
    coalesce(output.works, 0) AS works,
    coalesce(staff.authors, 0) AS authors,
    coalesce(citations, 0)::BIGINT AS citations
FROM (SELECT head, count(*) AS family_size FROM family GROUP BY head)
LEFT JOIN output USING (head)
LEFT JOIN staff USING (head)
