-- The ids in each task that match no node, or a node of another cluster.
SELECT t.id AS task_id, count(*)::INT AS requested, count(n.id)::INT AS found,
       coalesce(list(node_id ORDER BY node_id) FILTER (n.id IS NULL), []) AS missing_ids,
       coalesce(list(n.id ORDER BY n.id) FILTER (n.id IS NOT NULL AND n.cluster_id IS DISTINCT FROM t.cluster_id), [])
           AS foreign_ids
FROM (SELECT id, cluster_id, unnest(list_distinct(node_ids)) AS node_id FROM tasks) AS t
LEFT JOIN nodes AS n ON n.id = node_id
GROUP BY t.id
