-- The longest walk to each step. One with as many edges as the graph has names has passed through a cycle.
WITH RECURSIVE edges AS (
    SELECT cluster_id, unnest(list_concat(requires, member_steps)) AS step, step AS next_step FROM deploy_steps
    UNION SELECT cluster_id, step, unnest(list_concat(required_for, in_groups, [stage])) FROM deploy_steps
), steps AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS size
    FROM (SELECT cluster_id, step FROM edges UNION SELECT cluster_id, next_step FROM edges)
    WHERE step IS NOT NULL
), walks AS (
    SELECT cluster_id, step, size, 0 AS length FROM steps
    UNION
    SELECT cluster_id, next_step, size, length + 1 FROM walks JOIN edges USING (cluster_id, step)
    WHERE length < size AND next_step IS NOT NULL
)
SELECT cluster_id, step, if(max(length) < size, max(length), NULL) AS level,
       (cluster_id, step) IN (SELECT (cluster_id, step) FROM deploy_steps) AS defined,
       bool_or(max(length) = size) OVER (PARTITION BY cluster_id) AS cyclic
FROM walks
GROUP BY cluster_id, step, size
