-- The edges of every cluster's step graph.
WITH edges AS (
    SELECT cluster_id, unnest(list_concat(requires, member_steps)) AS from_step, step AS to_step FROM deploy_steps
    UNION SELECT cluster_id, step, unnest(list_concat(required_for, in_groups, [stage])) FROM deploy_steps
)
SELECT cluster_id, from_step, to_step, NOT list_has_all(defined, [from_step, to_step]) AS dangling
FROM edges JOIN (SELECT cluster_id, list(step) AS defined FROM deploy_steps GROUP BY cluster_id) USING (cluster_id)
WHERE from_step IS NOT NULL AND to_step IS NOT NULL
