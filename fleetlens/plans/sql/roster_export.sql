-- The stored roster with the status of each machine's node.
SELECT r.id, nullif(name, '') AS name, nullif(r.ip, '') AS ip, nullif(mp_ip, '') AS mp_ip,
       nullif(cabinet, '') AS cabinet, nullif(room, '') AS room, power_status, nullif(mac, '') AS mac, use_type,
       node_id, node_status
FROM roster AS r
LEFT JOIN (
    SELECT ip, min(id) AS node_id, arg_min(status, id) AS node_status FROM nodes WHERE ip != '' GROUP BY ip
) AS n ON n.ip = r.ip
WHERE sheet IS NULL
