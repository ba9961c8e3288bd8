WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), tagged AS (
    SELECT DISTINCT work.id, title, publication_year, cited_by_count, entry.id AS topic_id
    FROM work, unnest(work.topics) AS list(entry)
    WHERE entry.id IS NOT NULL
), known AS (
    SELECT tagged.*, subfield_id, field_id, domain_id FROM tagged JOIN topics ON topics.id = topic_id
), member AS (
    SELECT id, cited_by_count, 'topic' AS level, topic_id AS node_id FROM known
    UNION SELECT id, cited_by_count, 'subfield', subfield_id FROM known
    UNION SELECT id, cited_by_count, 'field', field_id FROM known
    UNION SELECT id, cited_by_count, 'domain', domain_id FROM known
)
SELECT level, node_id, count(*) AS works, sum(coalesce(cited_by_count, 0))::BIGINT AS citations
FROM member
WHERE node_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'all', 'all', count(*), coalesce(sum(cited_by_count), 0)::BIGINT
FROM (SELECT DISTINCT id, cited_by_count FROM known)
