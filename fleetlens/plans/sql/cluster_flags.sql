-- Whether each cluster is locked, uses bonds or has pending node changes.
SELECT c.id AS cluster_id,
       c.status NOT IN ('new', 'stopped') OR bool_or(n.status = 'ready') IS TRUE AS is_locked,
       bool_or(list_contains([i.type FOR i IN n.interfaces], 'bond')) IS TRUE AS has_bonds,
       bool_or(n.pending_addition OR n.pending_deletion OR list_count(n.pending_roles) > 0) IS TRUE AS has_changes
FROM clusters AS c LEFT JOIN nodes AS n ON n.cluster_id = c.id
GROUP BY c.id, c.status
