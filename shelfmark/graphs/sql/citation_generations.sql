WITH RECURSIVE node AS (
    SELECT DISTINCT id FROM works WHERE id IS NOT NULL
), edge AS (
    SELECT DISTINCT id AS citing, cited
    FROM works, unnest(referenced_works) AS list(cited)
    WHERE cited <> id AND cited IN (SELECT id FROM node)
), root AS (
    SELECT id FROM node LEFT JOIN edge ON cited = id GROUP BY id ORDER BY count(citing) DESC, id LIMIT 1
), reached(work_id, generation, via_work_id) USING KEY (work_id) AS (
    SELECT id, 0, NULL::VARCHAR FROM root
    UNION ALL
    SELECT citing, min(generation) + 1, min(cited)
    FROM reached JOIN edge ON cited = work_id
    WHERE citing NOT IN (SELECT work_id FROM recurring.reached)
    GROUP BY citing
)
SELECT work_id, (SELECT id FROM root) AS root_id, generation, via_work_id FROM reached
