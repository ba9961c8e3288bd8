SELECT id AS work_id, title, publication_year, entry.author.display_name AS author_name,
    entry.raw_affiliation_string
FROM (SELECT id, title, publication_year, unnest(authorships) AS entry FROM works)
