WITH author AS (
    SELECT * EXCLUDE (updated_date) FROM authors WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), stored AS (
    SELECT 'authors' AS entity, id, to_json(author) AS object FROM author
    UNION ALL SELECT 'institutions', id, to_json(institutions) FROM institutions
    UNION ALL SELECT 'sources', id, to_json(sources) FROM sources
    UNION ALL SELECT 'publishers', id, to_json(publishers) FROM publishers
    UNION ALL SELECT 'topics', id, to_json(topics) FROM topics
    UNION ALL SELECT 'concepts', id, to_json(concepts) FROM concepts
    UNION ALL SELECT 'funders', id, to_json(funders) FROM funders
), record AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS object
    FROM (SELECT 'authors' AS entity, * FROM raw_authors UNION ALL BY NAME SELECT * FROM raw_lookups)
    WHERE ends_with(file_name, '.gz')
        AND entity IN ('authors', 'institutions', 'sources', 'publishers', 'topics', 'concepts', 'funders')
), delivered AS (
    SELECT entity, object ->> 'id' AS id, object
    FROM record
    WHERE (object ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity, id
        ORDER BY try_cast(object ->> 'updated_date' AS TIMESTAMPTZ) DESC NULLS LAST,
            folder DESC, file_name DESC, line_no DESC
    ) = 1
), compared AS (
    SELECT entity, id,
        CASE WHEN stored.object IS NULL THEN 'added' WHEN delivered.object IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        list_sort([
            field FOR field IN json_keys(stored.object)
            IF (stored.object ->> field) IS DISTINCT FROM (delivered.object ->> field)
        ]) AS fields
    FROM stored FULL JOIN delivered USING (entity, id)
)
SELECT entity, id, change, if(change = 'changed', array_to_string(fields, ','), NULL) AS changed_fields
FROM compared
WHERE (change <> 'changed' OR len(fields) > 0)
    AND entity IN (SELECT entity FROM record WHERE regexp_matches(line, '[^ \t]'))
