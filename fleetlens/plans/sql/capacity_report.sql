-- Nodes per cluster, by allocation and by combination of deployed roles.
SELECT 'cluster' AS section, c.name AS label, count(n.id) AS nodes
FROM clusters AS c LEFT JOIN nodes AS n ON n.cluster_id = c.id
GROUP BY c.id, c.name
UNION ALL SELECT 'allocation', 'allocated', count(cluster_id) FROM nodes
UNION ALL SELECT 'allocation', 'unallocated', count(*) - count(cluster_id) FROM nodes
UNION ALL SELECT 'allocation', 'total', count(*) FROM nodes
UNION ALL
SELECT 'roles', array_to_string(list_sort(list_distinct(roles)), '+') AS label, count(*)
FROM nodes
WHERE list_count(roles) > 0
GROUP BY label
