-- The steps on a path from "prepare" to "deploy".
WITH RECURSIVE edges AS (
    SELECT cluster_id, unnest(list_concat(requires, member_steps)) AS from_step, step AS to_step FROM deploy_steps
    UNION SELECT cluster_id, step, unnest(list_concat(required_for, in_groups, [stage])) FROM deploy_steps
), descendants AS (
    SELECT cluster_id, 'prepare' AS step FROM deploy_steps
    UNION SELECT cluster_id, to_step FROM descendants JOIN edges USING (cluster_id) WHERE from_step = step
), ancestors AS (
    SELECT cluster_id, 'deploy' AS step FROM deploy_steps
    UNION SELECT cluster_id, from_step FROM ancestors JOIN edges USING (cluster_id) WHERE to_step = step
), kinds AS (
    SELECT cluster_id, step, arg_max_null(type, step_no) AS type FROM deploy_steps GROUP BY cluster_id, step
)
SELECT cluster_id, step, type, (type IN ('group', 'stage') OR starts_with(step, 'install_')) IS NOT TRUE AS skipped
FROM descendants JOIN ancestors USING (cluster_id, step) LEFT JOIN kinds USING (cluster_id, step)
