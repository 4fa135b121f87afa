-- What repairing the stuck clusters does to each cluster and its tasks.
SELECT c.id AS cluster_id,
       c.status IN ('deployment', 'error') AS repaired,
       if(c.status IN ('deployment', 'error'), 'operational', c.status) AS status,
       count(t.id) FILTER (c.status IN ('deployment', 'error')) AS tasks_dropped,
       count(t.id) FILTER (c.status NOT IN ('deployment', 'error')) AS tasks_left
FROM clusters AS c LEFT JOIN tasks AS t ON t.cluster_id = c.id
GROUP BY c.id, c.status
