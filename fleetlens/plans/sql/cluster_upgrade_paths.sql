-- The releases that each cluster may move to.
WITH ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY split_part(version, '-', 2) DESC, split_part(version, '-', 1) DESC,
                 operating_system != 'Ubuntu', operating_system != 'CentOS', operating_system, id
    )::INT AS release_rank
    FROM releases
)
SELECT c.id AS cluster_id, t.id AS target_release_id, t.id = r.id AS is_current,
       t.id IS NOT DISTINCT FROM c.pending_release_id AS is_pending, t.release_rank,
       if(t.version = '2014.1', '5.0', string_split(t.version, '-')[2]) AS env_version
FROM clusters AS c
JOIN releases AS r ON r.id = c.release_id
JOIN ranked AS t ON t.operating_system = r.operating_system
WHERE t.id = r.id OR list_contains(t.can_update_from_versions, r.version)
   OR list_contains(r.can_update_from_versions, t.version)
