WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), signed AS (
    SELECT DISTINCT work.id, type, entry.author.id AS author_id,
        list_sort(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+'))) AS words
    FROM work, unnest(authorships) AS list(entry)
), compared AS (
    SELECT preprint.id AS preprint_id, article.id AS article_id,
        len(list_intersect(preprint.words, article.words)) AS shared,
        len(preprint.words) + len(article.words) - shared AS in_either
    FROM signed AS preprint JOIN signed AS article USING (author_id)
    WHERE preprint.type = 'preprint' AND article.type = 'article'
)
SELECT preprint_id, article_id, shared / in_either AS similarity
FROM compared
WHERE shared > 0 AND 5 * shared >= 4 * in_either
QUALIFY row_number() OVER (PARTITION BY preprint_id ORDER BY similarity DESC, article_id) = 1
