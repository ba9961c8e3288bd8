WITH work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), author AS (
    SELECT * FROM authors WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), byline AS (
    SELECT id, unnest(authorships) AS entry, generate_subscripts(authorships, 1) AS place FROM work
), named AS (
    SELECT byline.id, place, coalesce(author.display_name, entry.author.display_name) AS name
    FROM byline LEFT JOIN author ON author.id = entry.author.id
), listed AS (
    SELECT id, list(name ORDER BY place) AS names FROM named WHERE name IS NOT NULL GROUP BY id
)
SELECT work.id AS work_id, title, publication_year, coalesce(names, []) AS author_names,
    sources.display_name AS source_name, publishers.display_name AS publisher_name, field_name
FROM work
LEFT JOIN listed ON listed.id = work.id
LEFT JOIN sources ON sources.id = work.locations[1].source.id
LEFT JOIN publishers ON publishers.id = sources.publisher_id
LEFT JOIN topics AS topic ON topic.id = work.topics[1].id
