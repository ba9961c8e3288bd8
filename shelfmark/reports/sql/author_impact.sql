WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), wrote AS (
    SELECT DISTINCT work.id, publication_year, cited_by_count, entry.author.id AS author_id
    FROM work, unnest(authorships) AS list(entry)
    WHERE entry.author.id IS NOT NULL
), ranked AS (
    SELECT author_id, publication_year, coalesce(cited_by_count, 0) AS cited,
        row_number() OVER (PARTITION BY author_id ORDER BY cited DESC) AS place
    FROM wrote
)
SELECT
    author_id,
    count(*) AS works,
    sum(cited)::BIGINT AS citations,
    count(*) FILTER (cited >= place) AS h_index,
    count(*) FILTER (cited >= 10) AS i10_index,
    min(publication_year) AS first_year,
    max(publication_year) AS last_year
FROM ranked
GROUP BY author_id
