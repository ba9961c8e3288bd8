WITH cites AS (
    SELECT DISTINCT id AS citing, cited
    FROM works, unnest(referenced_works) AS list(cited)
    WHERE cited <> id
), bibliography AS (
    SELECT citing AS id, list(cited) AS entries FROM cites GROUP BY citing
)
SELECT
    cited AS work_id,
    count(*) AS citers,
    count(*) FILTER (list_has_any(citer.entries, target.entries)) AS consolidating,
    citers - consolidating AS disrupting,
    (disrupting - consolidating) / citers AS score
FROM cites
JOIN bibliography AS citer ON citer.id = citing
JOIN bibliography AS target ON target.id = cited
GROUP BY cited
