WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), granted AS (
    SELECT id, cited_by_count, entry.funder AS funder_id,
        nullif(trim(lower(entry.award_id), ' '), '') AS award,
        list_bool_or([e.is_oa FOR e IN locations]) AS is_open
    FROM work, unnest(grants) AS list(entry)
    WHERE entry.funder IS NOT NULL
), funded AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS backers
    FROM (SELECT DISTINCT * EXCLUDE (award) FROM granted)
), awarded AS (
    SELECT funder_id, count(DISTINCT award) AS awards FROM granted GROUP BY funder_id
)
SELECT
    funder_id,
    display_name AS funder_name,
    count(*) AS works,
    awards,
    sum(coalesce(cited_by_count, 0))::BIGINT AS citations,
    count(*) FILTER (is_open) AS oa_works,
    count(*) FILTER (backers > 1) AS cofunded_works
FROM funded JOIN awarded USING (funder_id) LEFT JOIN funders ON funders.id = funder_id
GROUP BY ALL
