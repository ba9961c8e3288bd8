WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), tagged AS (
    SELECT DISTINCT work.id, title, publication_year, cited_by_count, entry.id AS topic_id
    FROM work, unnest(work.topics) AS list(entry)
    WHERE entry.id IS NOT NULL
)
SELECT topic_id,
    row_number() OVER (PARTITION BY topic_id ORDER BY cited_by_count DESC, id)::INTEGER AS place,
    id AS work_id, title, cited_by_count
FROM tagged
WHERE cited_by_count IS NOT NULL
QUALIFY place <= 10
