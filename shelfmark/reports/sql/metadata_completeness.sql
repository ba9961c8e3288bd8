SELECT
    publication_year,
    count(*) AS "rows",
    count(*) FILTER (trim(id, e' \t\r\n') <> '') AS with_id,
    count(*) FILTER (trim(title, e' \t\r\n') <> '') AS with_title,
    count(*) FILTER (trim(doi, e' \t\r\n') <> '') AS with_doi,
    count(*) FILTER (list_count([e.author.id FOR e IN authorships]) > 0) AS with_author_id,
    count(*) FILTER (list_count([e.source.id FOR e IN locations]) > 0) AS with_source_id,
    count(*) FILTER (list_count(works.topics) > 0) AS with_topics,
    count(*) FILTER (list_count(referenced_works) > 0) AS with_references,
    count(*) FILTER (list_count(grants) > 0) AS with_grants
FROM works
GROUP BY publication_year
