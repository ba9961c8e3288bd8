WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), wrote AS (
    SELECT DISTINCT work.id, publication_year, cited_by_count, entry.author.id AS author_id
    FROM work, unnest(authorships) AS list(entry)
    WHERE entry.author.id IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS team FROM wrote
)
SELECT
    a.author_id AS author_a,
    b.author_id AS author_b,
    count(*) AS works,
    sum(1 / (a.team - 1)) AS strength,
    min(a.publication_year) AS first_year,
    max(a.publication_year) AS last_year
FROM sized AS a JOIN sized AS b ON a.id = b.id AND a.author_id < b.author_id
GROUP BY ALL
HAVING count(*) >= 2
