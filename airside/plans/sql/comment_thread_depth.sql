WITH RECURSIVE links AS (
    SELECT id, post_id,
           CASE WHEN parent_id NOT IN ('', 'na') AND NOT starts_with(parent_id, 't3_')
                THEN regexp_replace(parent_id, '^t1_', '') END AS parent
    FROM forum_comments
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY id)
), reached AS (
    SELECT id, id AS root_id, 0 AS depth, CASE WHEN parent IS NULL THEN 'complete' ELSE 'orphaned' END AS status
    FROM links
    WHERE parent IS NULL OR parent NOT IN (SELECT id FROM links)
    UNION ALL
    SELECT links.id, root_id, depth + 1, status FROM links JOIN reached ON links.parent = reached.id
)
SELECT id, post_id, root_id, depth, coalesce(status, 'cycle') AS status FROM links LEFT JOIN reached USING (id)
