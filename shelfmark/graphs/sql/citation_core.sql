WITH RECURSIVE node AS (
    SELECT DISTINCT id FROM works WHERE id IS NOT NULL
), edge AS (
    SELECT DISTINCT id AS citing, cited
    FROM works, unnest(referenced_works) AS list(cited)
    WHERE cited <> id AND cited IN (SELECT id FROM node)
), link AS (
    SELECT citing AS id, cited AS other FROM edge UNION SELECT cited, citing FROM edge
), peeled AS (
    SELECT 0 AS pass, id, count(*) AS neighbours FROM link GROUP BY id
    UNION ALL
    SELECT one.pass + 1, one.id, count(*)
    FROM peeled AS one JOIN link USING (id) JOIN peeled AS another ON another.id = other
    WHERE one.neighbours >= 7 AND another.neighbours >= 7
        AND (SELECT min(neighbours) FROM peeled) < 7
    GROUP BY ALL
)
SELECT id AS work_id, last.neighbours AS core_degree, first.neighbours AS degree
FROM peeled AS last JOIN peeled AS first USING (id)
WHERE first.pass = 0 AND last.pass IN (SELECT pass FROM peeled GROUP BY pass HAVING min(neighbours) >= 7)
