SELECT id AS work_id, publication_year, entry.source.id AS source_id,
    entry.source.display_name AS source_name, entry.is_oa, entry.landing_page_url, entry.pdf_url
FROM (SELECT id, publication_year, unnest(locations) AS entry FROM works)
