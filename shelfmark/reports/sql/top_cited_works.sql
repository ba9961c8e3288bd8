SELECT title, cited_by_count, publication_year
FROM works
WHERE cited_by_count > 1000
QUALIFY row_number() OVER (
    ORDER BY cited_by_count DESC, title NULLS LAST, publication_year NULLS LAST
) <= 100
