-- What each node is due for or fit for.
WITH states AS (
    SELECT *, pending_deletion IS NOT TRUE AS staying, if(status = 'error', coalesce(error_type, ''), '') AS failure
    FROM nodes
)
SELECT id AS node_id,
       NOT staying OR failure = 'deletion' AS needs_delete,
       pending_addition IS TRUE OR (staying AND failure = 'provision') AS needs_provision,
       staying AND (status IN ('error', 'provisioned') OR coalesce(list_count(pending_roles), 0) > 0) AS needs_redeploy,
       status IN ('ready', 'provisioned') OR failure = 'deploy' AS can_upgrade,
       status = 'ready' AS can_start_stop
FROM states
