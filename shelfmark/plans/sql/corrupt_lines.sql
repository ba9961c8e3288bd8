WITH record AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS object
    FROM (
        SELECT 'works' AS entity, * FROM raw_works
        UNION ALL BY NAME SELECT 'authors' AS entity, * FROM raw_authors
        UNION ALL BY NAME SELECT * FROM raw_lookups
    )
    WHERE ends_with(file_name, '.gz') AND regexp_matches(line, '[^ \t]')
), judged AS (
    SELECT *, CASE
        WHEN object IS NULL THEN 'malformed'
        WHEN entity <> 'works' THEN NULL
        WHEN NOT regexp_full_match(object -> 'publication_year', 'null|-?\d+') THEN 'mistyped'
        WHEN NOT regexp_full_match(object -> 'cited_by_count', 'null|-?\d+') THEN 'mistyped'
    END AS reason
    FROM record
)
SELECT entity, folder, file_name, line_no, reason, line FROM judged WHERE reason IS NOT NULL
