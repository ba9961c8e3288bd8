WITH RECURSIVE work AS (
    SELECT * FROM works WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) = 1
), notice AS (
    SELECT entity, id, merged_into_id FROM merged_ids
    QUALIFY row_number() OVER (
        PARTITION BY entity, id ORDER BY merge_date DESC NULLS LAST, notice_id DESC
    ) = 1
), reach (entity, id, reached) AS (
    SELECT * FROM notice
    UNION
    SELECT r.entity, r.id, merged_into_id
    FROM reach r JOIN notice n ON n.entity = r.entity AND n.id = reached
), fate AS (
    -- A chain ends at an id without a notice, or at the smallest one that reaches itself.
    SELECT entity, id, min(reached) AS survivor
    FROM reach r
    WHERE NOT EXISTS (FROM notice n WHERE n.entity = r.entity AND n.id = r.reached)
        OR EXISTS (FROM reach c WHERE c.entity = r.entity AND c.id = r.reached AND c.id = c.reached)
    GROUP BY ALL
), link AS (
    SELECT 'authorship' AS kind, 'authors' AS entity, id,
        unnest([entry.author.id FOR entry IN authorships]) AS target
    FROM work
    UNION
    SELECT 'citation', 'works', id, unnest(referenced_works) FROM work
), moved AS (
    SELECT kind, if(w.id IS NULL, link.id, w.survivor) AS work_id,
        if(t.id IS NULL, target, t.survivor) AS target_id, link.id AS old_id, target
    FROM link
    LEFT JOIN fate w ON w.entity = 'works' AND w.id = link.id
    LEFT JOIN fate t ON t.entity = link.entity AND t.id = target
)
SELECT kind, work_id, target_id, count(*) AS old_links,
    NOT bool_or(work_id = old_id AND target_id = target) AS is_new
FROM moved
WHERE work_id IS NOT NULL AND target_id IS NOT NULL AND (kind = 'authorship' OR work_id != target_id)
GROUP BY ALL
