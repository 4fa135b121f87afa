-- The node records that shared MACs or serial numbers link, directly or through others.
WITH RECURSIVE marks AS (
    SELECT id, 'mac' AS kind, lower(mac) AS value FROM nodes
    UNION SELECT id, 'mac', unnest([lower(i.mac) FOR i IN interfaces IF i.type = 'ether']) FROM nodes
    UNION SELECT id, 'serial', nullif(meta.system.serial, 'Not Specified') FROM nodes
), links AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM marks AS a JOIN marks AS b USING (kind, value) WHERE value != ''
), linked AS (
    SELECT id, id AS other FROM nodes
    UNION SELECT id, b FROM linked JOIN links ON a = other
)
SELECT id AS node_id, min(other) AS machine_id, count(*) AS group_size FROM linked GROUP BY id
