WITH used AS (
    SELECT 'works_authorships' AS tbl, unnest([e.author.id FOR e IN authorships]) AS id FROM works
    UNION ALL SELECT 'works_locations', unnest([e.source.id FOR e IN locations]) FROM works
    UNION ALL SELECT 'works_topics', unnest([e.id FOR e IN works.topics]) FROM works
    UNION ALL SELECT 'works_concepts', unnest([e.id FOR e IN works.concepts]) FROM works
    UNION ALL SELECT 'works_citations', unnest(referenced_works) FROM works
    UNION ALL SELECT 'works_grants', unnest([e.funder FOR e IN grants]) FROM works
), known AS (
    SELECT 'works_authorships' AS tbl, id FROM authors
    UNION SELECT 'works_locations', id FROM sources
    UNION SELECT 'works_topics', id FROM topics
    UNION SELECT 'works_concepts', id FROM concepts
    UNION SELECT 'works_citations', id FROM works
    UNION SELECT 'works_grants', id FROM funders
), bridge AS (
    SELECT 'works_' || unnest(
        ['authorships', 'locations', 'topics', 'concepts', 'citations', 'grants']
    ) AS tbl
)
SELECT
    bridge.tbl,
    count(used.tbl) AS "rows",
    count(used.tbl) FILTER (used.id IS NULL) AS null_ids,
    count(used.id) FILTER (known.id IS NULL) AS dangling_rows,
    count(DISTINCT used.id) FILTER (known.id IS NULL) AS dangling_ids
FROM bridge
LEFT JOIN used ON used.tbl = bridge.tbl
LEFT JOIN known ON known.tbl = used.tbl AND known.id = used.id
GROUP BY bridge.tbl
