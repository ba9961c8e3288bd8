WITH record AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS object
    FROM (
        SELECT 'works' AS entity, * FROM raw_works
        UNION ALL BY NAME SELECT 'authors' AS entity, * FROM raw_authors
        UNION ALL BY NAME SELECT * FROM raw_lookups
    )
    WHERE ends_with(file_name, '.gz') AND regexp_matches(line, '[^ \t]')
), dated AS (
    SELECT entity, folder, object IS NULL AS is_malformed, object ->> 'id' AS id,
        try_cast(object ->> 'updated_date' AS TIMESTAMPTZ) AS updated_date,
        try_cast(regexp_extract(folder, 'updated_date=(\d{4}-\d\d-\d\d)', 1) AS TIMESTAMPTZ) AS filed
    FROM record
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY entity, id ORDER BY updated_date DESC NULLS LAST, folder DESC
    ) AS recency
    FROM dated
)
SELECT entity, folder, count(*) AS records,
    count(*) FILTER (is_malformed) AS malformed,
    count(*) FILTER (id IS NULL AND NOT is_malformed) AS without_id,
    count(*) FILTER (updated_date IS NULL AND NOT is_malformed) AS without_date,
    count(*) FILTER (updated_date < filed) AS filed_late,
    count(*) FILTER (id IS NOT NULL AND recency = 1) AS latest
FROM ranked
GROUP BY entity, folder
