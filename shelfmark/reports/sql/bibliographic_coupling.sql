WITH cites AS (
    SELECT DISTINCT id AS citing, cited
    FROM works, unnest(referenced_works) AS list(cited)
    WHERE cited <> id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY citing) AS length FROM cites
)
SELECT a.citing AS work_a, b.citing AS work_b, count(*) AS shared_references,
    count(*) / (a.length + b.length - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.cited = b.cited AND a.citing < b.citing
GROUP BY a.citing, b.citing, a.length, b.length
HAVING shared_references >= 3 AND similarity >= 0.5
