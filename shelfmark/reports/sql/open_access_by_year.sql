WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), free AS (
    SELECT work.id, entry.source.id AS source_id, entry.pdf_url
    FROM work, unnest(locations) AS list(entry)
    WHERE entry.is_oa
), open_work AS (
    SELECT free.id, bool_or(pdf_url <> '') AS has_pdf,
        bool_and(sources.type IS NOT DISTINCT FROM 'repository') AS repository_only
    FROM free LEFT JOIN sources ON sources.id = source_id
    GROUP BY free.id
)
SELECT
    publication_year,
    count(*) AS works,
    count(open_work.id) AS oa_works,
    count(*) FILTER (has_pdf) AS pdf_works,
    count(*) FILTER (repository_only) AS repository_only_works,
    count(open_work.id) / count(*) AS oa_share
FROM work LEFT JOIN open_work ON open_work.id = work.id
GROUP BY publication_year
