-- The standard conditions over each cluster's settings.
WITH parsed AS (
    SELECT id, mode, try_cast(editable_attrs AS JSON) AS settings, settings -> '$.kernel_params.kernel.value' AS kernel
    FROM clusters
)
SELECT id AS cluster_id,
       unnest(['debug_in_ha', 'any_ceph', 'no_log_server', 'two_replicas', 'plain_elevator']) AS rule,
       unnest([
           (settings -> '$.common.debug.value') = 'true' AND mode != 'multinode',
           (settings -> '$.storage.volumes_ceph.value') = 'true'
               OR (settings -> '$.storage.images_ceph.value') = 'true',
           json_type(settings, '$.syslog.syslog_server.value') = 'NULL',
           (settings -> '$.storage.osd_pool_size.value') = '"2"',
           NOT CASE json_type(kernel)
               WHEN 'VARCHAR' THEN contains(kernel ->> '$', 'bfq')
               WHEN 'ARRAY' THEN list_contains([item::VARCHAR FOR item IN json_extract(kernel, '$[*]')], '"bfq"')
           END
       ]) AS holds
FROM parsed
