-- CPUs, memory and disk space per cluster, for the spare pool and for the fleet.
WITH members AS (
    SELECT 'cluster' AS scope, c.id AS cluster_id, n.id, n.meta
    FROM clusters AS c LEFT JOIN nodes AS n ON n.cluster_id = c.id
    UNION ALL SELECT 'unallocated', NULL, id, meta FROM nodes WHERE cluster_id IS NULL
    UNION ALL SELECT 'fleet', NULL, id, meta FROM nodes
    UNION ALL VALUES ('unallocated', NULL, NULL, NULL), ('fleet', NULL, NULL, NULL)
)
SELECT scope, cluster_id, count(id) AS nodes,
       coalesce(sum(meta.cpu.real), 0)::BIGINT AS cores,
       coalesce(sum(meta.cpu.total), 0)::BIGINT AS threads,
       coalesce(sum(meta.memory.total), 0)::DECIMAL(38, 0) AS ram_bytes,
       coalesce(sum(list_sum([disk.size FOR disk IN meta.disks])), 0)::DECIMAL(38, 0) AS disk_bytes
FROM members
GROUP BY scope, cluster_id
