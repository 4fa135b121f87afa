-- The primary node of each role that needs one in an HA cluster.
WITH candidates AS (
    SELECT c.id AS cluster_id, r.role.name AS role, n.id AS node_id,
           CASE WHEN list_contains(n.primary_roles, r.role.name) THEN 1 WHEN n.status = 'ready' THEN 2 ELSE 3 END
               AS merit
    FROM clusters AS c
    JOIN (SELECT id, unnest(roles) AS role FROM releases) AS r ON r.id = c.release_id
    JOIN nodes AS n ON n.cluster_id = c.id
    WHERE c.mode IN ('ha_full', 'ha_compact') AND r.role.has_primary AND n.pending_deletion IS NOT TRUE
      AND list_contains(list_concat(n.roles, n.pending_roles), r.role.name)
)
SELECT cluster_id, role, node_id, ['kept', 'ready', 'first'][merit] AS reason, 'primary-' || role AS primary_role
FROM candidates
QUALIFY row_number() OVER (PARTITION BY cluster_id, role ORDER BY merit, node_id) = 1
