-- The nodes that each step runs on.
WITH steps AS (
    SELECT cluster_id, step, roles,
           CASE WHEN list_contains(roles, '*') THEN 'all' WHEN list_contains(roles, 'master') THEN 'master'
                ELSE 'role' END AS matched_by
    FROM deploy_steps
    QUALIFY step_no = max(step_no) OVER (PARTITION BY cluster_id, step)
)
SELECT cluster_id, step, n.id AS node_id, matched_by
FROM steps AS s JOIN nodes AS n USING (cluster_id)
WHERE matched_by = 'all' OR (matched_by = 'role' AND list_has_any(s.roles, list_concat(n.roles, n.pending_roles)))
UNION ALL SELECT cluster_id, step, NULL, matched_by FROM steps WHERE matched_by = 'master'
