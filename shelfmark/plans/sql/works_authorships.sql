SELECT id AS work_id, publication_year, entry.author.id AS author_id,
    entry.author.display_name AS author_name, entry.author_position, entry.raw_affiliation_string
FROM (SELECT id, publication_year, unnest(authorships) AS entry FROM works)
