-- The log files of each node and their sizes.
SELECT n.id AS node_id, source, count(*) AS line_count, sum(strlen(line) + 1)::BIGINT AS size_bytes,
       max(received_at) AS last_received
FROM (SELECT DISTINCT * FROM log_lines) JOIN nodes AS n ON folder = if(n.status = 'discover', n.ip, n.fqdn)
GROUP BY n.id, source
