-- All pages of the default node listing.
WITH listed AS (
    SELECT *, row_number() OVER (ORDER BY cluster_id DESC NULLS FIRST, name NULLS LAST, id) - 1 AS earlier
    FROM nodes
    WHERE status = 'ready' AND online AND NOT (node_type = -1 AND error_type IS NULL)
)
SELECT id AS node_id, earlier // 25 + 1 AS page_no, (earlier % 25 + 1)::INT AS row_no, name, cluster_id,
       coalesce(list_sort([i.id FOR i IN interfaces IF i IS NOT NULL]), []) AS interface_ids
FROM listed
