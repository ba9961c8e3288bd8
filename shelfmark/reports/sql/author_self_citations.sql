WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), wrote AS (
    SELECT DISTINCT work.id, publication_year, cited_by_count, entry.author.id AS author_id
    FROM work, unnest(authorships) AS list(entry)
    WHERE entry.author.id IS NOT NULL
), cites AS (
    SELECT DISTINCT id AS citing, cited
    FROM work, unnest(referenced_works) AS list(cited)
    WHERE cited <> id
)
SELECT target.author_id, count(*) AS citations, count(own.id) AS self_citations,
    self_citations / citations AS self_share
FROM cites
JOIN wrote AS target ON target.id = cited
LEFT JOIN wrote AS own ON own.id = citing AND own.author_id = target.author_id
GROUP BY target.author_id
