WITH mention AS (
    SELECT 'works_authorships' AS tbl, e.author.id AS id, e.author.display_name AS listed_name
    FROM (SELECT unnest(authorships) AS e FROM works)
    UNION ALL SELECT 'works_locations', e.source.id, e.source.display_name
    FROM (SELECT unnest(locations) AS e FROM works)
    UNION ALL SELECT 'works_topics', e.id, e.display_name FROM (SELECT unnest(topics) AS e FROM works)
    UNION ALL SELECT 'works_concepts', e.id, e.display_name FROM (SELECT unnest(concepts) AS e FROM works)
    UNION ALL SELECT 'works_grants', e.funder, e.funder_display_name
    FROM (SELECT unnest(grants) AS e FROM works)
), entity AS (
    SELECT 'works_authorships' AS tbl, id, display_name AS current_name FROM authors
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
    UNION ALL SELECT 'works_locations', id, display_name FROM sources
    UNION ALL SELECT 'works_topics', id, display_name FROM topics
    UNION ALL SELECT 'works_concepts', id, display_name FROM concepts
    UNION ALL SELECT 'works_grants', id, display_name FROM funders
)
SELECT tbl, id, listed_name, current_name, count(*) AS rows
FROM mention JOIN entity USING (tbl, id)
WHERE current_name IS NOT NULL AND listed_name IS DISTINCT FROM current_name
GROUP BY ALL
