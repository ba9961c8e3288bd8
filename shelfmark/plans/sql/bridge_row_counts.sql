UNPIVOT (
    SELECT
        coalesce(sum(len(authorships)), 0)::BIGINT AS works_authorships,
        coalesce(sum(len(locations)), 0)::BIGINT AS works_locations,
        coalesce(sum(len(works.topics)), 0)::BIGINT AS works_topics,
        coalesce(sum(len(works.concepts)), 0)::BIGINT AS works_concepts,
        coalesce(sum(len(referenced_works)), 0)::BIGINT AS works_citations,
        coalesce(sum(len(grants)), 0)::BIGINT AS works_grants
    FROM works
) ON COLUMNS(*) INTO NAME tbl VALUE "rows"
