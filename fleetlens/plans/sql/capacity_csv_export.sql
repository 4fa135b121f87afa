-- The records of the capacity sheet, ending in their checksum.
WITH counts AS (
    SELECT 2 AS block, c.id, c.name AS label, count(n.id) AS nodes
    FROM clusters AS c LEFT JOIN nodes AS n ON n.cluster_id = c.id
    GROUP BY c.id, c.name
    UNION ALL SELECT 3, 1, 'Total number allocated of nodes', count(cluster_id) FROM nodes
    UNION ALL SELECT 3, 2, 'Total number of unallocated nodes', count(*) - count(cluster_id) FROM nodes
    UNION ALL
    SELECT 6, 0, array_to_string(list_sort(list_distinct(roles)), '+') AS label, count(*)
    FROM nodes
    WHERE list_count(roles) > 0
    GROUP BY label
), records AS (
    SELECT block, id, label,
           if(regexp_matches(label, '[,|\r\n]'), '|' || replace(label, '|', '||') || '|', label) || ',' || nodes AS line
    FROM counts
    UNION ALL VALUES
        (1, 0, '', 'Environment Name,Node Count'),
        (4, 0, '', ''),
        (5, 0, '', 'Node role(s),Number of nodes with this configuration')
), numbered AS (
    SELECT row_number() OVER (ORDER BY block, id, label) AS line_no, line FROM records
)
SELECT line_no, line FROM numbered
UNION ALL SELECT count(*) + 1, '' FROM numbered
UNION ALL
SELECT count(*) + 2, 'Checksum,' || md5(string_agg(line || chr(13) || chr(10), '' ORDER BY line_no)) FROM numbered
