WITH RECURSIVE node AS (
    SELECT DISTINCT id FROM works WHERE id IS NOT NULL
), edge AS (
    SELECT DISTINCT id AS citing, cited
    FROM works, unnest(referenced_works) AS list(cited)
    WHERE cited <> id AND cited IN (SELECT id FROM node)
), outlet AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY citing) AS share FROM edge
), ranked AS (
    SELECT 0 AS iteration, id, 1 / count(*) OVER () AS score FROM node
    UNION ALL
    SELECT iteration + 1, id,
        0.15 / count(*) OVER ()
        + 0.85 * (
            coalesce(received, 0)
            + sum(if(id IN (SELECT citing FROM edge), 0, score)) OVER () / count(*) OVER ()
        )
    FROM ranked LEFT JOIN (
        SELECT cited AS id, sum(score * share) AS received
        FROM ranked JOIN outlet ON citing = ranked.id
        GROUP BY cited
    ) USING (id)
    WHERE iteration < 20
)
SELECT id AS work_id, score FROM ranked WHERE iteration = 20
