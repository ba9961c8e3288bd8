WITH cites AS (
    SELECT DISTINCT id AS citing, cited
    FROM works, unnest(referenced_works) AS list(cited)
    WHERE cited <> id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cited) AS citers FROM cites
)
SELECT a.cited AS work_a, b.cited AS work_b, count(*) AS cocitations,
    count(*) / sqrt(a.citers * b.citers) AS cosine
FROM sized AS a JOIN sized AS b ON a.citing = b.citing AND a.cited < b.cited
GROUP BY a.cited, b.cited, a.citers, b.citers
HAVING count(*) >= 3
