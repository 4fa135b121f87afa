-- Each cluster's mean deployment and provisioning progress.
WITH shares AS (
    SELECT cluster_id,
           CASE WHEN status IN ('discover', 'provisioned') THEN 0
                WHEN status IN ('deploying', 'ready') THEN coalesce(progress, 0) END AS deployment,
           if(status IN ('provisioning', 'provisioned'), coalesce(progress, 0), NULL) AS provisioning
    FROM nodes
    UNION ALL SELECT cluster_id, 100, NULL FROM nodes WHERE NOT online
)
SELECT id AS cluster_id, (sum(deployment) // count(deployment))::INT AS deployment_progress,
       (sum(provisioning) // count(provisioning))::INT AS provisioning_progress
FROM clusters LEFT JOIN shares ON shares.cluster_id = id
GROUP BY id
