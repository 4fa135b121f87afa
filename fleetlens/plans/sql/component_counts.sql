-- Memory modules by size, CPUs by frequency and NICs by speed in each cluster.
WITH rated AS (
    SELECT id, cluster_id, 'memory' AS kind, unnest([m.size FOR m IN meta.memory.devices IF m IS NOT NULL]) AS rating
    FROM nodes
    UNION ALL SELECT id, cluster_id, 'cpu', unnest([c.frequency FOR c IN meta.cpu.spec IF c IS NOT NULL]) FROM nodes
    UNION ALL
    SELECT id, cluster_id, 'nic', unnest([i.current_speed FOR i IN meta.interfaces IF i IS NOT NULL]) FROM nodes
)
SELECT cluster_id, kind, rating, count(*) AS components, count(DISTINCT id) AS nodes
FROM rated
GROUP BY cluster_id, kind, rating
