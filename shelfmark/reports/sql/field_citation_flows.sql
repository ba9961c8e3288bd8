WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), cites AS (
    SELECT DISTINCT id AS citing, cited
    FROM work, unnest(referenced_works) AS list(cited)
    WHERE cited <> id
), fielded AS (
    SELECT work.*, topic.field_id
    FROM work LEFT JOIN topics AS topic ON topic.id = work.topics[1].id
)
SELECT
    citer.field_id AS citing_field_id,
    target.field_id AS cited_field_id,
    count(*) AS citations,
    count(*) / sum(count(*)) OVER (PARTITION BY citer.field_id) AS share,
    median((citer.publication_year - target.publication_year)::DOUBLE) AS median_age
FROM cites JOIN fielded AS citer ON citer.id = citing JOIN fielded AS target ON target.id = cited
WHERE citer.field_id IS NOT NULL AND target.field_id IS NOT NULL
GROUP BY citer.field_id, target.field_id
