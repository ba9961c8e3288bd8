SELECT id AS work_id, publication_year, entry.id AS concept_id, entry.display_name AS concept_name,
    entry.level AS concept_level, entry.score AS concept_score
FROM (SELECT id, publication_year, unnest(works.concepts) AS entry FROM works)
