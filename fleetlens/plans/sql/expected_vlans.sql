-- The VLAN tags that each NIC of a cluster node should see.
WITH ports AS (
    SELECT id AS node_id, cluster_id, unnest(interfaces) AS i FROM nodes
), carried AS (
    SELECT nic.i.id AS interface_id, nic.node_id, nic.i.name AS iface, nic.cluster_id,
           unnest(coalesce(bond.i, nic.i).network_ids) AS network_id
    FROM ports AS nic
    LEFT JOIN ports AS bond ON bond.node_id = nic.node_id AND bond.i.id = nic.i.bond_id AND bond.i.type = 'bond'
    WHERE nic.i.type = 'ether'
), tagged AS (
    SELECT interface_id, node_id, iface,
           CASE WHEN w.group_id IS NULL THEN []
                WHEN w.name = 'private' THEN generate_series(c.vlan_lo, c.vlan_hi)
                WHEN w.name = 'fixed' THEN range(c.fixed_vlan_start, c.fixed_vlan_start + c.fixed_amount)
                ELSE [w.vlan_start] END AS tags
    FROM carried
    JOIN networks AS w ON w.id = network_id
    JOIN (SELECT id, net_config.* FROM clusters) AS c ON c.id = carried.cluster_id
)
SELECT interface_id, node_id, iface,
       list_sort(list_distinct(flatten(list(if(list_count(tags) > 0, tags, [0])))))::INT[] AS vlans
FROM tagged
GROUP BY interface_id, node_id, iface
