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
)
SELECT
    coalesce(work.id, delivered.id) AS id,
    CASE
        WHEN work.id IS NULL THEN 'added' WHEN delivered.id IS NULL THEN 'removed' ELSE 'changed'
    END AS change,
    CASE WHEN change = 'changed' THEN concat_ws(
        ',',
        if(work.cited_by_count IS DISTINCT FROM delivered.cited_by_count, 'cited_by_count', NULL),
        if(work.publication_year IS DISTINCT FROM delivered.publication_year, 'publication_year', NULL),
        if(work.referenced_works IS DISTINCT FROM delivered.referenced_works, 'referenced_works', NULL),
        if(work.title IS DISTINCT FROM delivered.title, 'title', NULL)
    ) END AS changed_fields,
    work.cited_by_count AS old_cited_by_count,
    delivered.cited_by_count AS new_cited_by_count
FROM work FULL JOIN delivered ON delivered.id = work.id
WHERE changed_fields IS DISTINCT FROM ''
