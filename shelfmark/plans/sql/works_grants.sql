SELECT id AS work_id, publication_year, entry.funder AS funder_id,
    entry.funder_display_name AS funder_name, entry.award_id
FROM (SELECT id, publication_year, unnest(grants) AS entry FROM works)
