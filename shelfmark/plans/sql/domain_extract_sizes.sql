WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), cites AS (
    SELECT DISTINCT id AS citing, cited
    FROM work, unnest(referenced_works) AS list(cited)
    WHERE cited <> id
), wrote AS (
    SELECT DISTINCT work.id, publication_year, cited_by_count, entry.author.id AS author_id
    FROM work, unnest(authorships) AS list(entry)
    WHERE entry.author.id IS NOT NULL
), affiliated AS (
    SELECT work.id, publication_year, cited_by_count, entry.author.id AS author_id, institution_id
    FROM work, unnest(authorships) AS list(entry), unnest(entry.institution_ids) AS ids(institution_id)
    WHERE institution_id IS NOT NULL
), hosted AS (
    SELECT work.id, entry.source.id AS source_id FROM work, unnest(locations) AS list(entry)
), member AS (
    SELECT work.id, domain_id
    FROM work JOIN topics AS topic ON topic.id = work.topics[1].id
    WHERE domain_id IS NOT NULL
), content AS (
    SELECT domain_id, 'work' AS kind, [id] AS item FROM member
    UNION
    SELECT citer.domain_id, 'citation', [citing, cited]
    FROM cites JOIN member AS citer ON citer.id = citing JOIN member AS target ON target.id = cited
    WHERE citer.domain_id = target.domain_id
    UNION
    SELECT domain_id, 'author', [author_id] FROM member JOIN wrote USING (id)
    WHERE author_id IN (SELECT id FROM authors)
    UNION
    SELECT domain_id, 'institution', [institution_id] FROM member JOIN affiliated USING (id)
    WHERE institution_id IN (SELECT id FROM institutions)
    UNION
    SELECT domain_id, 'source', [source_id] FROM member JOIN hosted USING (id)
    WHERE source_id IN (SELECT id FROM sources)
)
SELECT
    domain_id,
    count(*) FILTER (kind = 'work') AS works,
    count(*) FILTER (kind = 'citation') AS citations,
    count(*) FILTER (kind = 'author') AS authors,
    count(*) FILTER (kind = 'institution') AS institutions,
    count(*) FILTER (kind = 'source') AS sources
FROM content
GROUP BY domain_id
