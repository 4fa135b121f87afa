-- The addresses of the nodes that have each deployed role in each cluster.
SELECT cluster_id, role, count(*) AS nodes, coalesce(list(ip ORDER BY id) FILTER (ip IS NOT NULL), []) AS ips
FROM (SELECT id, cluster_id, ip, unnest(list_distinct(roles)) AS role FROM nodes)
WHERE cluster_id IN (SELECT id FROM clusters)
GROUP BY cluster_id, role
