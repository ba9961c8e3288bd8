WITH RECURSIVE work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), link AS (
    SELECT id, unnest(parent_ids) AS parent_id FROM concepts
), family AS (
    SELECT id AS head, id AS member FROM concepts
    UNION
    SELECT head, id FROM family JOIN link ON parent_id = member
), tagged AS (
    SELECT work.id, entry.id AS concept FROM work, unnest(work.concepts) AS list(entry)
)
SELECT
    head AS concept_id,
    count(DISTINCT member) - 1 AS descendants,
    count(DISTINCT id) FILTER (member = head) AS direct_works,
    count(DISTINCT id) AS total_works
FROM family LEFT JOIN tagged ON concept = member
GROUP BY head
