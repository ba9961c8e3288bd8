WITH RECURSIVE record AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS object
    FROM (
        SELECT 'works' AS entity, * FROM raw_works
        UNION ALL BY NAME SELECT 'authors' AS entity, * FROM raw_authors
        UNION ALL BY NAME SELECT * FROM raw_lookups
    )
    WHERE ends_with(file_name, '.gz') AND regexp_matches(line, '[^ \t]')
), found AS (
    SELECT entity, NULL::VARCHAR AS path, object AS value FROM record WHERE object IS NOT NULL
    UNION ALL
    SELECT entity, unnest(CASE json_type(value)
        WHEN 'OBJECT' THEN [
            {'path': concat_ws('.', path, member.key), 'value': member.value}
            FOR member IN map_entries(value::MAP(VARCHAR, JSON))
        ]
        WHEN 'ARRAY' THEN [{'path': path || '[]', 'value': element} FOR element IN value::JSON[]]
    END, max_depth := 2)
    FROM found
), kind AS (
    SELECT entity, path, CASE
        WHEN regexp_full_match(value, '-?\d+') THEN 'bigint'
        WHEN json_type(value) = 'OBJECT' THEN 'struct'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        ELSE nullif(lower(json_type(value)), 'null')
    END AS kind
    FROM found
    WHERE path IS NOT NULL
)
SELECT entity, path, CASE
    WHEN count(DISTINCT kind) = 1 THEN min(kind)
    WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
    ELSE 'string'
END AS data_type, count(*) AS occurrences, count(kind) AS filled
FROM kind
GROUP BY entity, path
