WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), cites AS (
    SELECT DISTINCT id AS citing, cited
    FROM work, unnest(referenced_works) AS list(cited)
    WHERE cited <> id
)
SELECT id AS work_id, cited_by_count AS stated, count(citing) AS observed, stated - observed AS gap
FROM work LEFT JOIN cites ON cited = id
GROUP BY id, cited_by_count
