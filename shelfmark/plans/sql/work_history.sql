WITH version AS (
    SELECT DISTINCT id, updated_date, title, publication_year, cited_by_count, referenced_works
    FROM works
    WHERE id IS NOT NULL
)
SELECT id, updated_date AS valid_from, lead(updated_date) OVER history AS valid_to,
    title, publication_year, cited_by_count,
    CASE WHEN row_number() OVER history > 1 THEN concat_ws(
        ',',
        if(cited_by_count IS DISTINCT FROM lag(cited_by_count) OVER history, 'cited_by_count', NULL),
        if(publication_year IS DISTINCT FROM lag(publication_year) OVER history, 'publication_year', NULL),
        if(referenced_works IS DISTINCT FROM lag(referenced_works) OVER history, 'referenced_works', NULL),
        if(title IS DISTINCT FROM lag(title) OVER history, 'title', NULL)
    ) END AS changed_fields
FROM version
WINDOW history AS (PARTITION BY id ORDER BY updated_date NULLS FIRST)
