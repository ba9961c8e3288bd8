WITH RECURSIVE work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), chain AS (
    SELECT id AS publisher_id, [id] AS visited, parent_id AS next FROM publishers
    UNION ALL
    SELECT publisher_id, list_append(visited, id), parent_id
    FROM chain JOIN publishers ON id = next
    WHERE NOT list_contains(visited, next)
), owned AS (
    SELECT publisher_id, CASE
        WHEN list_contains(visited, next) THEN list_min(visited[list_position(visited, next):])
        ELSE visited[-1]
    END AS group_id
    FROM chain
    QUALIFY row_number() OVER (PARTITION BY publisher_id ORDER BY len(visited) DESC) = 1
)
SELECT group_id, publication_year, publishers.display_name AS group_name, count(*) AS works,
    count(*) / sum(count(*)) OVER (PARTITION BY publication_year) AS share
FROM work
JOIN sources ON sources.id = work.locations[1].source.id
JOIN owned USING (publisher_id)
JOIN publishers ON publishers.id = group_id
GROUP BY group_id, publication_year, publishers.display_name
