-- The interfaces of cluster nodes that carry a management network.
SELECT i.id AS interface_id, node_id, cluster_id, i.name AS iface, i.type
FROM (SELECT id AS node_id, cluster_id, unnest(interfaces) AS i FROM nodes)
WHERE cluster_id IN (SELECT id FROM clusters)
  AND list_has_any(i.network_ids, (SELECT list(id) FROM networks WHERE name = 'management'))
