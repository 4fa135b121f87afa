-- VLAN tags and tag ranges that clash or lie out of bounds.
WITH plans AS (
    SELECT id AS cluster_id, net_provider = 'neutron' AS neutron, segmentation_type,
           CASE WHEN NOT neutron THEN fixed_vlan_start WHEN segmentation_type = 'vlan' THEN vlan_lo
                WHEN segmentation_type = 'gre' THEN gre_lo END AS lo,
           CASE WHEN NOT neutron THEN fixed_vlan_start::BIGINT + fixed_amount - 1
                WHEN segmentation_type = 'vlan' THEN vlan_hi ELSE gre_hi END AS hi
    FROM (SELECT id, net_provider, net_config.* FROM clusters)
), tags AS (
    SELECT * FROM networks JOIN plans USING (cluster_id)
)
SELECT cluster_id, 'same_tag' AS rule, a.id AS network_id, b.id AS other_id
FROM tags AS a JOIN tags AS b USING (cluster_id, group_id, vlan_start)
WHERE a.id < b.id
UNION ALL
SELECT cluster_id, 'tag_out_of_range', id, NULL FROM tags WHERE NOT neutron AND vlan_start NOT BETWEEN 2 AND 4094
UNION ALL
SELECT cluster_id, if(neutron, 'tag_in_private_range', 'tag_in_fixed_range'), id, NULL
FROM tags
WHERE (NOT neutron OR segmentation_type = 'vlan') AND vlan_start BETWEEN lo AND hi
UNION ALL
SELECT cluster_id, if(neutron, 'bad_segment_range', 'fixed_out_of_range'), NULL, NULL
FROM plans
WHERE lo IS NOT NULL AND hi IS NOT NULL
  AND (lo < 2 OR (neutron AND lo > hi) OR hi > if(neutron AND segmentation_type = 'gre', 65535, 4094))
