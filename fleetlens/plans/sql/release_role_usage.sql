-- The roles that each release lists or that its nodes hold.
WITH listed_roles AS (
    SELECT id AS release_id, unnest([role.name FOR role IN roles IF role IS NOT NULL]) AS role, true AS is_listed
    FROM releases
), held_roles AS (
    SELECT release_id, cluster_id, unnest(list_distinct(list_concat(roles, pending_roles))) AS role
    FROM nodes JOIN clusters ON clusters.id = cluster_id
)
SELECT release_id, role, count(is_listed) > 0 AS listed, count(DISTINCT cluster_id) AS clusters,
       count(cluster_id) AS nodes, count(cluster_id) = 0 AS removable
FROM listed_roles FULL JOIN held_roles USING (release_id, role)
GROUP BY release_id, role
