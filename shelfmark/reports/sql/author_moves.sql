WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), affiliated AS (
    SELECT work.id, publication_year, cited_by_count, entry.author.id AS author_id, institution_id
    FROM work, unnest(authorships) AS list(entry), unnest(entry.institution_ids) AS ids(institution_id)
    WHERE institution_id IS NOT NULL
), home AS (
    SELECT author_id, publication_year AS year, institution_id
    FROM affiliated
    WHERE author_id IS NOT NULL AND publication_year IS NOT NULL
    GROUP BY author_id, publication_year, institution_id
    QUALIFY row_number() OVER (
        PARTITION BY author_id, publication_year ORDER BY count(DISTINCT id) DESC, institution_id
    ) = 1
)
SELECT
    author_id,
    year,
    lag(year) OVER career AS previous_year,
    lag(institution_id) OVER career AS from_institution_id,
    institution_id AS to_institution_id,
    lag(country_code) OVER career <> country_code AS crosses_border
FROM home LEFT JOIN institutions ON institutions.id = institution_id
WINDOW career AS (PARTITION BY author_id ORDER BY year)
QUALIFY from_institution_id <> to_institution_id
