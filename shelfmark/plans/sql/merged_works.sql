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
), offered AS (
    SELECT id, 'kept' AS action, updated_date, title, publication_year, cited_by_count FROM work
    UNION ALL
    SELECT id, if(id IN (SELECT id FROM work), 'updated', 'inserted'),
        updated_date, title, publication_year, cited_by_count
    FROM delivered
)
SELECT * FROM offered
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_date DESC NULLS LAST, action = 'kept' DESC
) = 1
