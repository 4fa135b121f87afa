-- The members of each finished multicast probe that a node did not hear.
WITH probed AS (
    SELECT id AS task_id, list_distinct(node_ids) AS members, unnest(list_distinct(node_ids)) AS node_id
    FROM tasks
    WHERE name = 'multicast_verification' AND status != 'running'
), answers AS (
    SELECT task_id, node_id, [item::VARCHAR FOR item IN json_extract(try_cast(payload AS JSON), '$.heard[*]')] AS heard
    FROM task_messages
    WHERE method = 'multicast_verification_resp' AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY task_id, node_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT task_id, node_id, heard IS NULL AS silent,
       if(heard IS NULL, NULL, list_sort([id FOR id IN members IF NOT list_contains(heard, id::VARCHAR)])) AS not_heard
FROM probed LEFT JOIN answers USING (task_id, node_id)
WHERE silent OR len(not_heard) > 0
