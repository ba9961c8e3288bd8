WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), cleaned AS (
    SELECT id, cited_by_count, rtrim(substr(lower(doi), strpos(lower(doi), '10.')), ' ') AS clean_doi
    FROM work
    WHERE contains(doi, '10.')
)
SELECT
    id AS work_id,
    clean_doi,
    count(*) OVER (PARTITION BY clean_doi) AS group_size,
    first(id) OVER (PARTITION BY clean_doi ORDER BY cited_by_count DESC NULLS LAST, id) AS keep_work_id
FROM cleaned
QUALIFY group_size > 1
