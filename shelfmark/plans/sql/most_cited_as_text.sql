SELECT
    row_number() OVER (
        ORDER BY works.cited_by_count DESC, works.title NULLS LAST, works.publication_year NULLS LAST
    )::INTEGER AS row_no,
    coalesce(title, '') AS title,
    cited_by_count::VARCHAR AS cited_by_count,
    coalesce(publication_year::VARCHAR, '') AS publication_year
FROM works
WHERE works.cited_by_count > 1000
QUALIFY row_no <= 20
