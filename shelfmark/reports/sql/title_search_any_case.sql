SELECT id, title, publication_year, cited_by_count,
    contains(title, 'drift of quorvex lattices') AS exact_case
FROM works
WHERE contains(lower(title), 'drift of quorvex lattices')
