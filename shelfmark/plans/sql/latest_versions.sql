WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), history AS (
    SELECT id, count(*) AS n_rows, count(DISTINCT [updated_date]) AS n_versions FROM works GROUP BY id
)
SELECT id, updated_date, title, publication_year, cited_by_count, n_rows, n_versions
FROM work JOIN history USING (id)
