WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), titled AS (
    SELECT id, title, regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+') AS words
    FROM work
    WHERE len(words) > 0
), hit AS (
    SELECT id, title, word, len(words) AS length, count(*) AS repeats
    FROM titled, unnest(words) AS list(word)
    WHERE word IN ('drift', 'quorvex', 'lattices')
    GROUP BY ALL
), rarity AS (
    SELECT word,
        ln(1 + ((SELECT count(*) FROM titled) - count(*) + 0.5) / (count(*) + 0.5)) AS weight
    FROM hit
    GROUP BY word
), scored AS (
    SELECT id, title, sum(
        weight * 2.2 * repeats
        / (repeats + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM titled)))
    ) AS score
    FROM hit JOIN rarity USING (word)
    GROUP BY id, title
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, id)::INTEGER AS place,
    id AS work_id, title, score
FROM scored
QUALIFY place <= 100
