WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), known AS (
    SELECT id AS author_id, last_known_institution_id AS institution FROM authors
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), written AS (
    SELECT DISTINCT id, unnest([entry.author.id FOR entry IN authorships]) AS author_id FROM work
), tagged AS (
    SELECT DISTINCT id, unnest([topic.id FOR topic IN topics]) AS topic_id
    FROM work WHERE is_retracted IS NOT TRUE
), expert AS (
    SELECT topic_id, author_id AS reviewer_id, institution, count(*) AS topic_works
    FROM tagged JOIN written USING (id) JOIN known USING (author_id)
    GROUP BY ALL
), preprint AS (
    SELECT id, topics[1].id AS topic_id,
        flatten([entry.institution_ids FOR entry IN authorships]) AS institutions
    FROM work WHERE type = 'preprint'
), together AS (
    SELECT DISTINCT a.author_id, b.author_id AS reviewer_id FROM written a JOIN written b USING (id)
), conflicts AS (
    SELECT DISTINCT id, reviewer_id FROM preprint JOIN written USING (id) JOIN together USING (author_id)
)
SELECT id AS preprint_id,
    (row_number() OVER (PARTITION BY id ORDER BY topic_works DESC, reviewer_id))::INT AS place,
    reviewer_id, topic_id, topic_works
FROM preprint JOIN expert USING (topic_id) ANTI JOIN conflicts USING (id, reviewer_id)
WHERE list_contains(institutions, institution) IS NOT TRUE
QUALIFY place <= 5
