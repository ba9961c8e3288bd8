WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), tagged AS (
    SELECT DISTINCT work.id, entry.id AS concept
    FROM work, unnest(work.concepts) AS list(entry)
    WHERE entry.id IS NOT NULL AND entry.score > 0 AND NOT isnan(entry.score)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY concept) AS size FROM tagged
)
SELECT a.concept AS concept_a, b.concept AS concept_b, count(*) AS works,
    count(*) * (SELECT count(DISTINCT id) FROM tagged) / (a.size * b.size) AS lift
FROM sized AS a JOIN sized AS b ON a.id = b.id AND a.concept < b.concept
GROUP BY a.concept, b.concept, a.size, b.size
HAVING count(*) >= 2
