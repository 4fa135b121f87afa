-- Start, end, outcome, subtasks and answering nodes of each audited task.
WITH closings AS (
    SELECT task_id, ts, try_cast(payload AS JSON) ->> '$.status' AS status
    FROM task_messages
    WHERE node_id IS NULL AND status IN ('ready', 'error')
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT t.id AS task_id,
       CASE WHEN name IN ('deploy', 'deployment', 'provision', 'node_deletion', 'update', 'cluster_deletion',
                          'stop_deployment', 'reset_environment') THEN 'cluster_changes'
            WHEN name IN ('check_networks', 'check_before_deployment', 'verify_networks', 'check_dhcp',
                          'multicast_verification') THEN 'cluster_checking'
            WHEN name IN ('dump', 'capacity_log') THEN 'operations' END AS action_group,
       name AS action_name, cluster_id, t.ts AS started_at, c.ts AS ended_at, c.status AS ended_with,
       list_sort(ARRAY(SELECT id FROM tasks WHERE parent_id = t.id)) AS subtask_ids,
       list_sort(list_distinct(ARRAY(SELECT node_id FROM task_messages AS m WHERE m.task_id = t.id)))
           AS answered_node_ids
FROM tasks AS t LEFT JOIN closings AS c ON c.task_id = t.id
WHERE action_group IS NOT NULL
