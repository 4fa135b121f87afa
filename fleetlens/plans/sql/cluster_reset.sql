-- The nodes of finished resets, back in discovery.
SELECT id AS node_id, cluster_id, 'discover' AS status, false AS online, true AS pending_addition,
       false AS pending_deletion, []::VARCHAR[] AS roles,
       list_sort(list_distinct(coalesce(n.roles, []) || coalesce(n.pending_roles, []))) AS pending_roles,
       list_sort(list_distinct(coalesce([lease.ip FOR lease IN leases], []))) AS freed_ips
FROM nodes AS n
WHERE cluster_id IN (SELECT id FROM clusters) AND EXISTS (
    FROM tasks AS t
    WHERE t.cluster_id = n.cluster_id AND t.name = 'reset_environment' AND t.status = 'ready'
      AND list_contains(t.node_ids, n.id)
)
