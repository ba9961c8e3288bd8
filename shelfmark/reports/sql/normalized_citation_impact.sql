WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), fielded AS (
    SELECT work.*, topic.field_id
    FROM work LEFT JOIN topics AS topic ON topic.id = work.topics[1].id
)
SELECT
    id AS work_id,
    field_id,
    publication_year,
    type,
    count(*) OVER peer AS peers,
    cited_by_count / nullif(avg(cited_by_count) OVER peer, 0) AS relative_impact,
    (rank() OVER (peer ORDER BY cited_by_count) - 1) / count(*) OVER peer AS percentile
FROM fielded
WHERE field_id IS NOT NULL AND publication_year IS NOT NULL
    AND type IS NOT NULL AND cited_by_count IS NOT NULL
WINDOW peer AS (PARTITION BY field_id, publication_year, type)
