WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), cites AS (
    SELECT DISTINCT id AS citing, cited
    FROM work, unnest(referenced_works) AS list(cited)
    WHERE cited <> id
), item AS (
    SELECT id, locations[1].source.id AS source_id, publication_year + unnest([1, 2]) AS year
    FROM work
    WHERE locations[1].source.id IS NOT NULL AND publication_year IS NOT NULL
), dated AS (
    SELECT citing, cited, publication_year FROM cites JOIN work ON id = citing
)
SELECT source_id, year, display_name AS source_name, count(DISTINCT item.id) AS items,
    count(citing) AS citations, citations / items AS impact
FROM item
LEFT JOIN dated ON cited = item.id AND publication_year = year
LEFT JOIN sources ON sources.id = source_id
GROUP BY source_id, year, display_name
