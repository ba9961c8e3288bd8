WITH author AS (
    SELECT * FROM authors WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), wrote AS (
    SELECT works.id, publication_year, entry.author.id AS author_id, entry.author_position
    FROM works, unnest(authorships) AS list(entry)
    WHERE works.id IS NOT NULL AND entry.author.id IS NOT NULL
)
SELECT author_id, publication_year, display_name AS author_name,
    count(DISTINCT wrote.id) AS works,
    count(DISTINCT wrote.id) FILTER (author_position = 'first') AS first_author_works
FROM wrote LEFT JOIN author ON author.id = author_id
GROUP BY ALL
