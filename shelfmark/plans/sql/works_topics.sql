SELECT id AS work_id, publication_year, entry.id AS topic_id, entry.display_name AS topic_name,
    entry.score AS topic_score
FROM (SELECT id, publication_year, unnest(works.topics) AS entry FROM works)
