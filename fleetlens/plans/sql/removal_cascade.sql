-- The rows that deleted clusters and removed nodes take with them or leave detached.
WITH gone AS (
    SELECT id FROM clusters
    WHERE id IN (SELECT cluster_id FROM tasks WHERE name = 'cluster_deletion' AND status = 'ready')
), deleted AS (
    SELECT 'clusters' AS table_name, id AS row_id FROM gone
    UNION ALL SELECT 'networks', id FROM networks WHERE cluster_id IN (FROM gone)
    UNION ALL SELECT 'tasks', id FROM tasks WHERE cluster_id IN (FROM gone)
    UNION ALL
    SELECT 'nodes', id FROM nodes
    WHERE cluster_id IN (FROM gone) OR id IN (
        SELECT node_id FROM task_messages
        WHERE method IN ('remove_nodes_resp', 'remove_cluster_resp')
          AND (try_cast(payload AS JSON) ->> '$.result') IN ('removed', 'inaccessible')
    )
), mentions AS (
    SELECT id, unnest([lease.network_id FOR lease IN leases]) AS network_id FROM nodes
    UNION ALL SELECT id, unnest(flatten([i.network_ids FOR i IN interfaces])) FROM nodes
)
SELECT table_name, row_id, 'deleted' AS action FROM deleted
UNION
SELECT 'nodes', id, 'detached' FROM mentions
WHERE network_id IN (SELECT row_id FROM deleted WHERE table_name = 'networks')
  AND id NOT IN (SELECT row_id FROM deleted WHERE table_name = 'nodes')
UNION
SELECT 'task_messages', seq, 'detached' FROM task_messages
WHERE task_id IN (SELECT row_id FROM deleted WHERE table_name = 'tasks')
   OR node_id IN (SELECT row_id FROM deleted WHERE table_name = 'nodes')
