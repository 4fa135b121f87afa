from collections import defaultdict

from fleetlens.sources.schemas import TABLE_SCHEMAS
from tests.brute_force.settings import can_upgrade
from tests.brute_force.terms import (
    Record,
    canonical,
    coalesce,
    first,
    get,
    held,
    is_plain_mac,
    items,
    merge,
    nics,
    nulls_first,
    filter_dicts,
    readable,
    register_expected,
    get_typed,
)

RESET_NODES_SCHEMA = """node_id bigint, cluster_id bigint, status string, online boolean, pending_addition boolean,
    pending_deletion boolean, roles array<string>, pending_roles array<string>, freed_ips array<string>"""


def finished_cluster_ids(t, task_name):
    return {
        task.cluster_id
        for task in t.tasks
        if (task.name, task.status) == (task_name, "ready")
    } & set(t.by_id("clusters"))


@register_expected(
    "mac string, node_id bigint, name string, kernel_params string, pending_deletion boolean, change string"
)
def node_change_merge(t):
    field_types = {"name": str, "kernel_params": str, "pending_deletion": bool}
    nodes = {node.id: Record(node, change="kept") for node in t.nodes}
    nodes_by_mac = {node.mac: node for node in nodes.values()}
    nodes_by_nic_mac = {
        nic.mac: node for node in reversed(nodes.values()) for nic in nics(node)
    }
    for _, _, body in t.requests("PUT", "/api/nodes"):
        for item in filter_dicts(body):
            mac = get_typed(item, "mac", str)
            nic_macs = items(
                get_typed(nic, "mac", str)
                for nic in filter_dicts(get(item, "meta.interfaces"))
            )
            nic_matches = sorted(
                items(nodes_by_nic_mac.get(nic_mac.lower()) for nic_mac in nic_macs),
                key=lambda node: node.id,
            )
            direct_match = (
                nodes.get(get_typed(item, "id", int))
                if mac is None
                else nodes_by_mac.get(mac.lower())
            )
            if target := direct_match or first(nic_matches):
                target.update(
                    {
                        name: get_typed(item, name, field_type)
                        for name, field_type in field_types.items()
                        if name in item
                    },
                    change="updated",
                )
    for _, node_id, _ in t.requests("DELETE", "/api/nodes/ID"):
        nodes.pop(node_id, None)
    for _, _, body in t.requests("POST", "/api/nodes"):
        if (
            is_plain_mac(mac := get_typed(body, "mac", str))
            and mac.lower() not in nodes_by_mac
        ):
            nodes_by_mac[mac.lower()] = None
            yield mac.lower(), None, get_typed(
                body, "name", str
            ), None, False, "inserted"
    yield from (
        (node.mac, node.id, *(node[name] for name in field_types), node.change)
        for node in nodes.values()
    )


@register_expected(
    """node_id bigint, cluster_id bigint, group_id bigint, roles array<string>, pending_roles array<string>,
    pending_addition boolean, pending_deletion boolean, applied bigint, refused bigint"""
)
def node_assignment_apply(t):
    nodes = {node.id: Record(node, applied=0, refused=0) for node in t.nodes}
    for request, cluster_id, body in t.requests(
        "POST", "/api/clusters/ID/(?:un)?assignment"
    ):
        for item in filter_dicts(body):
            if not (node := nodes.get(get_typed(item, "id", int))):
                continue
            updates = None
            if request.url.endswith("/assignment"):
                if cluster_id in t.by_id("clusters") and node.cluster_id is None:
                    roles = [
                        role
                        for role in get_typed(item, "roles", list) or []
                        if isinstance(role, str)
                    ]
                    updates = {
                        "cluster_id": cluster_id,
                        "pending_roles": roles,
                        "pending_addition": True,
                    }
            elif node.cluster_id == cluster_id and not node.pending_deletion:
                cleared_fields = dict.fromkeys(
                    ("cluster_id", "group_id", "roles", "pending_roles")
                )
                updates = (
                    cleared_fields
                    if node.status == "discover"
                    else {"pending_deletion": True}
                )
            node.update(updates or {})
            node["applied" if updates else "refused"] += 1
    for node in nodes.values():
        roles = (sorted(set(items(node[name]))) for name in ("roles", "pending_roles"))
        flags = bool(node.pending_addition), bool(node.pending_deletion)
        yield node.id, node.cluster_id, node.group_id, *roles, *flags, node.applied, node.refused


@register_expected("cluster_id bigint, node_id bigint, action string, violation string")
def membership_diff(t):
    requests = t.requests("PUT", "/api/clusters/ID")
    node_ids_by_cluster = {
        cluster_id: body["nodes"]
        for _, cluster_id, body in requests
        if get_typed(body, "nodes", list) is not None
    }
    for cluster in t.clusters:
        if cluster.id in node_ids_by_cluster:
            desired_ids, current_ids = (
                {n for n in node_ids_by_cluster[cluster.id] if type(n) is int},
                {node.id for node in t.nodes_of(cluster)},
            )
            yield from (
                (
                    cluster.id,
                    node_id,
                    "keep" if node_id in desired_ids else "remove",
                    None,
                )
                for node_id in current_ids
            )
            for node_id in desired_ids - current_ids:
                node = t.by_id("nodes").get(node_id, Record())
                violations = {
                    "unknown_node": not node,
                    "offline": node.online is False,
                    "other_cluster": node.cluster_id is not None,
                }
                yield cluster.id, node_id, "add", first(
                    name for name, applies in violations.items() if applies
                )


@register_expected(
    "cluster_id bigint, kind string, node_id bigint, requests bigint, since timestamp"
)
def pending_changes(t):
    clear_timestamps = defaultdict(list)
    pending_timestamps = defaultdict(list)
    for task in t.tasks:
        if (task.name, task.status) == ("deploy", "ready") and task.ts:
            clear_timestamps[task.cluster_id].append(task.ts)
    for request, cluster_id, body in t.requests(
        "POST", "/api/clusters/ID/unassignment"
    ):
        for node_id in items(get_typed(item, "id", int) for item in filter_dicts(body)):
            clear_timestamps[cluster_id, node_id].append(request.ts)
    url_patterns = {
        "attributes": "clusters/ID/attributes(?:/defaults)?",
        "networks": "clusters/ID/network_configuration/(?:neutron|nova_network)",
        "disks": "nodes/ID/disks",
        "interfaces": "nodes/ID/interfaces",
    }
    for kind, pattern in url_patterns.items():
        for request, resource_id, _ in t.requests("PUT PATCH", f"/api/{pattern}"):
            node_key = get(t.by_id("nodes").get(resource_id), "cluster_id"), resource_id
            cluster_id, node_id = (
                node_key if pattern.startswith("nodes") else (resource_id, None)
            )
            is_cleared = any(
                ts > request.ts
                for ts in clear_timestamps[cluster_id]
                + clear_timestamps[cluster_id, node_id]
            )
            if cluster_id in t.by_id("clusters") and not is_cleared:
                pending_timestamps[cluster_id, kind, node_id].append(request.ts)
    return (
        (*key, len(timestamps), min(timestamps))
        for key, timestamps in pending_timestamps.items()
    )


@register_expected(
    "cluster_id bigint, repaired boolean, status string, tasks_dropped bigint, tasks_left bigint"
)
def cluster_repair(t):
    for cluster in t.clusters:
        task_count = len(t.by("tasks", "cluster_id")[cluster.id])
        needs_repair = cluster.status in ("deployment", "error")
        yield cluster.id, needs_repair, *(
            ("operational", task_count, 0)
            if needs_repair
            else (cluster.status, 0, task_count)
        )


def reset_nodes(t, reset_tasks):
    reset_keys = {
        (task.cluster_id, node_id)
        for task in reset_tasks
        for node_id in items(task.node_ids)
    }
    for node, cluster in t.cluster_nodes:
        if (cluster.id, node.id) in reset_keys:
            freed_ips = sorted(set(items(lease.ip for lease in items(node.leases))))
            yield node.id, cluster.id, "discover", False, True, False, [], held(
                node
            ), freed_ips


@register_expected(RESET_NODES_SCHEMA)
def cluster_reset(t):
    return reset_nodes(
        t,
        [
            task
            for task in t.tasks
            if (task.name, task.status) == ("reset_environment", "ready")
        ],
    )


@register_expected(RESET_NODES_SCHEMA)
def deployment_stop(t):
    stop_tasks = {}
    for task in sorted(t.tasks, key=lambda task: nulls_first(task.ts)):
        if (task.name, task.status) == ("stop_deployment", "ready"):
            stop_tasks[task.cluster_id] = task
        elif task.name in ("deploy", "deployment", "provision"):
            stop_tasks.pop(task.cluster_id, None)
    return reset_nodes(t, stop_tasks.values())


@register_expected(
    "seq bigint, cluster_id bigint, reasons array<string>, valid boolean"
)
def cluster_update_validation(t):
    for request, cluster_id, body in t.requests("PUT", "/api/clusters/ID"):
        cluster = t.by_id("clusters").get(cluster_id, Record())
        pending_release_id = get_typed(body, "pending_release_id", int)
        release, target_release = map(
            t.by_id("releases").get, (cluster.release_id, pending_release_id)
        )
        violations = {
            "unreadable_body": not isinstance(body, dict),
            "unknown_cluster": not cluster,
            "name_taken": any(
                other.id != cluster_id and other.name == get(body, "name")
                for other in t.clusters
            ),
            "provider_changed": cluster
            and get_typed(body, "net_provider", str)
            not in (None, cluster.net_provider),
            "upgrade_not_allowed": pending_release_id is not None
            and not (
                release and target_release and can_upgrade(release, target_release)
            ),
        }
        yield request.seq, cluster_id, sorted(
            name for name, applies in violations.items() if applies
        ), not any(violations.values())


@register_expected(TABLE_SCHEMAS["nodes"])
def table_export(t):
    return t.nodes


@register_expected("table_name string, row_id bigint, action string")
def removal_cascade(t):
    deleted_ids = {"clusters": finished_cluster_ids(t, "cluster_deletion")}
    for table in ("networks", "tasks", "nodes"):
        deleted_ids[table] = {
            row.id
            for row in getattr(t, table)
            if row.cluster_id in deleted_ids["clusters"]
        }
    for message in t.task_messages:
        if message.method in (
            "remove_nodes_resp",
            "remove_cluster_resp",
        ) and message.node_id in t.by_id("nodes"):
            if get(readable(message.payload), "result") in ("removed", "inaccessible"):
                deleted_ids["nodes"].add(message.node_id)
    yield from (
        (table, row_id, "deleted")
        for table, ids in deleted_ids.items()
        for row_id in ids
    )
    for node in t.nodes:
        referenced_network_ids = {
            lease.network_id for lease in items(node.leases)
        }.union(*(items(interface.network_ids) for interface in items(node.interfaces)))
        if (
            node.id not in deleted_ids["nodes"]
            and referenced_network_ids & deleted_ids["networks"]
        ):
            yield "nodes", node.id, "detached"
    for message in t.task_messages:
        if (
            message.task_id in deleted_ids["tasks"]
            or message.node_id in deleted_ids["nodes"]
        ):
            yield "task_messages", message.seq, "detached"


@register_expected(
    "node_id bigint, group_id bigint, user_set string, replaced_info string, moved boolean, cluster_info string"
)
def schema_upgrade_backfill(t):
    for node in t.nodes:
        cluster = t.by_id("clusters").get(node.cluster_id, Record())
        cluster_info = readable(cluster.replaced_info) or {}
        migrated_info = first(
            item
            for item in filter_dicts(cluster_info.pop("nodes", None))
            if item.get("uid") == str(node.id)
        )
        yield (
            node.id,
            coalesce(node.group_id, cluster.default_group_id),
            '{"mysql_disk":"","var_dir_disk":""}',
            canonical(migrated_info or readable(node.replaced_info) or {}),
            migrated_info is not None,
            canonical(cluster_info) if cluster else None,
        )


@register_expected(
    """seq bigint, pk bigint, outcome string, name string, status string, cluster_id bigint, cpu_total int,
    ram_bytes bigint"""
)
def fixture_load(t):
    def resolve_inheritance(record):
        return (
            merge(resolve_inheritance(record["extend"]), record)
            if isinstance(get(record, "extend"), dict)
            else record
        )

    field_types = {
        "name": str,
        "status": str,
        "cluster_id": int,
        "meta.cpu.total": int,
        "meta.memory.total": int,
    }
    existing_ids = set(t.by_id("nodes"))
    for row in t.fixture_records:
        record = readable(row.record)
        pk, resolved = get_typed(record, "pk", int), resolve_inheritance(record)
        violations = {
            "unreadable": record is None,
            "no_pk": pk is None,
            "other_model": get(resolved, "model") != "node",
            "exists": pk in existing_ids,
        }
        if rejection_reason := first(
            name for name, applies in violations.items() if applies
        ):
            yield row.seq, pk, rejection_reason, *[None] * 5
        else:
            existing_ids.add(pk)
            values = [
                get_typed(resolved, f"fields.{path}", field_type)
                for path, field_type in field_types.items()
            ]
            yield row.seq, pk, (
                "inserted"
                if values[2] in (None, *t.by_id("clusters"))
                else "unresolved"
            ), *values


@register_expected("pk bigint, document string")
def fixture_dump(t):
    for node in t.nodes:
        fields = {
            name: node[name]
            for name in (
                "cluster_id",
                "error_msg",
                "ip",
                "mac",
                "name",
                "online",
                "progress",
                "status",
            )
        }
        fields["roles"] = node.roles and items(node.roles)
        non_null_fields = {
            name: value for name, value in fields.items() if value is not None
        }
        yield node.id, canonical(
            {"pk": node.id, "model": "node", "fields": non_null_fields}
        )


@register_expected(
    "table_name string, rows_saved bigint, rows_restored bigint, rows_differing bigint, same_schema boolean"
)
def fleet_backup_restore(t):
    for table in (
        "releases",
        "clusters",
        "networks",
        "nodes",
        "roster",
        "deploy_steps",
        "tasks",
    ):
        yield table, len(getattr(t, table)), len(getattr(t, table)), 0, True
