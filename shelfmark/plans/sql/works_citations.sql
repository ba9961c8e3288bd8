SELECT id AS citing_work_id, publication_year, unnest(referenced_works) AS cited_work_id FROM works
