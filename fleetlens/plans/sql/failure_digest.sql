-- The names and messages of each cluster's failed nodes.
SELECT cluster_id, count(*) AS failed_nodes, string_agg(quoted, ', ' ORDER BY id) AS names,
       string_agg(quoted || ': ' || coalesce(error_msg, 'Unknown error'), chr(10) ORDER BY id) AS details
FROM (SELECT *, concat(chr(39), name, chr(39)) AS quoted FROM nodes)
WHERE error_type IN ('deploy', 'provision') AND (status = 'error' OR NOT online)
  AND cluster_id IN (SELECT id FROM clusters)
GROUP BY cluster_id
