WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), cites AS (
    SELECT DISTINCT id AS citing, cited
    FROM work, unnest(referenced_works) AS list(cited)
    WHERE cited <> id
)
SELECT
    citing AS work_id,
    citer.publication_year,
    count(*) AS n_references,
    list(cited ORDER BY cited) FILTER (target.is_retracted) AS retracted_ids,
    count(*) FILTER (target.is_retracted) / count(*) AS retracted_share
FROM cites JOIN work AS citer ON citer.id = citing LEFT JOIN work AS target ON target.id = cited
WHERE citer.is_retracted IS NOT TRUE
GROUP BY ALL
HAVING bool_or(target.is_retracted)
