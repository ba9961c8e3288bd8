WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), affiliated AS (
    SELECT work.id, publication_year, cited_by_count, entry.author.id AS author_id, institution_id
    FROM work, unnest(authorships) AS list(entry), unnest(entry.institution_ids) AS ids(institution_id)
    WHERE institution_id IS NOT NULL
), took_part AS (
    SELECT *, count(*) OVER (PARTITION BY country_code) AS size
    FROM (
        SELECT DISTINCT affiliated.id, country_code
        FROM affiliated JOIN institutions ON institutions.id = institution_id
    )
)
SELECT a.country_code AS country_a, b.country_code AS country_b, count(*) AS works,
    count(*) / sqrt(a.size * b.size) AS strength
FROM took_part AS a JOIN took_part AS b ON a.id = b.id AND a.country_code < b.country_code
GROUP BY a.country_code, b.country_code, a.size, b.size
