WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), tagged AS (
    SELECT DISTINCT work.id, title, publication_year, cited_by_count, entry.id AS topic_id
    FROM work, unnest(work.topics) AS list(entry)
    WHERE entry.id IS NOT NULL
), yearly AS (
    SELECT topic_id, publication_year, count(*) AS works FROM tagged GROUP BY ALL
), total AS (
    SELECT publication_year, count(DISTINCT id) AS works FROM tagged GROUP BY ALL
)
SELECT
    now.topic_id,
    now.publication_year,
    now.works,
    now.works / total.works AS share,
    coalesce(earlier.works, 0) AS previous_works,
    (now.works - earlier.works) / earlier.works AS growth,
    sum(now.works) OVER (
        PARTITION BY now.topic_id ORDER BY now.publication_year
    )::BIGINT AS cumulative_works
FROM yearly AS now
JOIN total ON total.publication_year = now.publication_year
LEFT JOIN yearly AS earlier
    ON earlier.topic_id = now.topic_id AND earlier.publication_year = now.publication_year - 1
