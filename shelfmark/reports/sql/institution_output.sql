WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), affiliated AS (
    SELECT work.id, publication_year, cited_by_count, entry.author.id AS author_id, institution_id
    FROM work, unnest(authorships) AS list(entry), unnest(entry.institution_ids) AS ids(institution_id)
    WHERE institution_id IS NOT NULL
), credit AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY id) AS fraction
    FROM (SELECT DISTINCT * EXCLUDE (author_id) FROM affiliated)
)
SELECT
    institution_id,
    publication_year,
    display_name AS institution_name,
    country_code,
    count(*) AS works,
    sum(fraction) AS fractional_works,
    sum(coalesce(cited_by_count, 0))::BIGINT AS citations,
    rank() OVER (PARTITION BY publication_year ORDER BY count(*) DESC)::INTEGER AS year_rank
FROM credit LEFT JOIN institutions ON institutions.id = institution_id
GROUP BY institution_id, publication_year, display_name, country_code
