WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), cites AS (
    SELECT DISTINCT id AS citing, cited
    FROM work, unnest(referenced_works) AS list(cited)
    WHERE cited <> id
), yearly AS (
    SELECT cited AS work_id, citer.publication_year AS citing_year,
        citer.publication_year - target.publication_year AS age, count(*) AS citations
    FROM cites JOIN work AS citer ON citer.id = citing JOIN work AS target ON target.id = cited
    WHERE citer.publication_year IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    sum(citations) OVER (PARTITION BY work_id ORDER BY citing_year)::BIGINT AS cumulative_citations
FROM yearly
