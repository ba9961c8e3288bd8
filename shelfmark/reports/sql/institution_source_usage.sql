WITH work AS (
    SELECT *, locations[1].source.id AS source_id,
        list_contains([place.is_oa FOR place IN locations], true) IS NOT TRUE AS paywalled
    FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), credited AS (
    SELECT DISTINCT id, publication_year,
        unnest(flatten([entry.institution_ids FOR entry IN authorships])) AS institution_id
    FROM work
), citation AS (
    SELECT DISTINCT id, unnest(referenced_works) AS cited FROM work
), used AS (
    SELECT id, source_id, false AS is_citation, false AS paywalled FROM work
    UNION ALL
    SELECT citation.id, source_id, true, paywalled
    FROM citation JOIN work ON work.id = cited AND cited != citation.id
), counted AS (
    SELECT institution_id, publication_year, source_id,
        count(*) FILTER (NOT is_citation) AS published, count(*) FILTER (is_citation) AS citations,
        count(*) FILTER (paywalled) AS paywalled_citations
    FROM credited JOIN used USING (id)
    WHERE institution_id IS NOT NULL AND source_id IS NOT NULL
    GROUP BY ALL
)
SELECT institution_id, publication_year, source_id, display_name AS source_name, publisher_id,
    published, citations, paywalled_citations,
    (rank() OVER (
        PARTITION BY institution_id, publication_year ORDER BY paywalled_citations DESC
    ))::INT AS paywall_rank
FROM counted LEFT JOIN sources ON sources.id = source_id
