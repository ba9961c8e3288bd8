WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), record AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS object
    FROM raw_works
    WHERE ends_with(file_name, '.gz') AND regexp_matches(line, '[^ \t]')
), delivered AS (
    SELECT
        object ->> 'id' AS id,
        try_cast(object ->> 'updated_date' AS TIMESTAMPTZ) AS updated_date,
        object ->> 'title' AS title,
        try_cast(regexp_extract(object -> 'publication_year', '^-?\d+$') AS INTEGER) AS publication_year,
        try_cast(regexp_extract(object -> 'cited_by_count', '^-?\d+$') AS BIGINT) AS cited_by_count,
        (object -> 'referenced_works')::VARCHAR[] AS referenced_works
    FROM record
    WHERE (object ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updated_date DESC NULLS LAST, folder DESC, file_name DESC, line_no DESC
    ) = 1
), renewed AS (
    SELECT delivered.id, work.referenced_works AS earlier, delivered.referenced_works AS later
    FROM delivered LEFT JOIN work ON work.id = delivered.id
    WHERE work.id IS NULL OR delivered.updated_date > coalesce(work.updated_date, '-infinity')
), dropped AS (
    SELECT id, unnest(earlier) AS cited FROM renewed EXCEPT SELECT id, unnest(later) FROM renewed
), gained AS (
    SELECT id, unnest(later) AS cited FROM renewed EXCEPT SELECT id, unnest(earlier) FROM renewed
)
SELECT id AS citing_work_id, cited AS cited_work_id, change
FROM (SELECT *, 'delete' AS change FROM dropped UNION ALL SELECT *, 'insert' FROM gained)
WHERE cited IS NOT NULL
