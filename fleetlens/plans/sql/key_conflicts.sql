-- Names and addresses that several nodes, or several roster rows, share.
WITH uses AS (
    SELECT 'nodes' AS table_name, id, unnest(['name', 'ip', 'mac']) AS field, unnest([name, ip, lower(mac)]) AS value
    FROM nodes
    UNION SELECT 'nodes', id, 'mac', unnest([lower(i.mac) FOR i IN interfaces IF i.type = 'ether']) FROM nodes
    UNION SELECT 'roster', id, unnest(['name', 'ip', 'mp_ip', 'mac']), unnest([name, ip, mp_ip, lower(mac)]) FROM roster
)
SELECT table_name, field, value, count(*) AS holders, list(id ORDER BY id) AS ids
FROM uses
WHERE value != ''
GROUP BY table_name, field, value
HAVING count(*) > 1
