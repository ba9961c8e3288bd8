WITH registry AS (
    SELECT unnest([
        'works', 'authors', 'institutions', 'sources', 'publishers', 'topics', 'funders', 'domains',
        'fields', 'subfields', 'awards', 'concepts', 'continents', 'countries', 'institution-types',
        'keywords', 'languages', 'licenses', 'sdgs', 'source-types', 'work-types'
    ]) AS entity
), latest AS (
    SELECT * FROM job_runs
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY started_on DESC, run_id DESC) = 1
)
SELECT
    entity,
    coalesce(state, 'NOT STARTED') AS status,
    coalesce((execution_seconds // 60) || 'm', '-') AS runtime,
    bool_and(status IN ('SUCCEEDED', 'FAILED')) OVER () AS all_done
FROM registry LEFT JOIN latest USING (entity)
