-- The node of each report, by the first key that finds one.
WITH reports AS (
    SELECT DISTINCT seq, ip, lower(mac) AS mac FROM agent_reports
), hits AS (
    SELECT seq, 1 AS rank, 'ip' AS matched_by, n.id, n.mac FROM reports AS r JOIN nodes AS n ON n.ip = r.ip
    UNION ALL SELECT seq, 2, 'power_ip', n.id, n.mac FROM reports AS r JOIN nodes AS n ON n.power_ip = r.ip
    UNION ALL SELECT seq, 3, 'mac', n.id, n.mac FROM reports AS r JOIN nodes AS n ON n.mac = r.mac
    UNION ALL SELECT seq, 4, 'new', NULL, mac FROM reports
)
SELECT seq, min(id) AS node_id, matched_by, count(id) AS candidates,
       arg_min(h.mac IS DISTINCT FROM r.mac, coalesce(id, 0)) AS mac_differs
FROM hits AS h JOIN reports AS r USING (seq)
GROUP BY seq, rank, matched_by
QUALIFY rank = min(rank) OVER (PARTITION BY seq)
