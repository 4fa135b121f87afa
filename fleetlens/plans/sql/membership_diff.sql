-- Whom to add, keep and remove to reach each cluster's last requested list of members.
WITH lists AS (
    SELECT c.id AS cluster_id, json_extract(try_cast(body AS JSON), '$.nodes[*]') AS members
    FROM api_requests AS r
    JOIN clusters AS c ON c.id = try_cast(regexp_extract(url, '^/api/clusters/(\d+)$', 1) AS BIGINT)
    WHERE method = 'PUT' AND r.status LIKE '20%' AND json_type(try_cast(body AS JSON), '$.nodes') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY ts DESC, seq DESC) = 1
), sides AS (
    SELECT cluster_id, 'add' AS action,
           unnest([item::BIGINT FOR item IN members IF json_type(item) IN ('BIGINT', 'UBIGINT')]) AS node_id
    FROM lists
    UNION SELECT cluster_id, 'remove', id FROM nodes JOIN lists USING (cluster_id)
), actions AS (
    SELECT cluster_id, node_id, if(count(*) = 2, 'keep', min(action)) AS action FROM sides GROUP BY cluster_id, node_id
)
SELECT a.*,
       CASE WHEN action != 'add' THEN NULL WHEN n.id IS NULL THEN 'unknown_node' WHEN NOT n.online THEN 'offline'
            WHEN n.cluster_id IS NOT NULL THEN 'other_cluster' END AS violation
FROM actions AS a LEFT JOIN nodes AS n ON n.id = node_id
