import hashlib
import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from tests.brute_force.terms import (
    Record,
    canonical,
    coalesce,
    first,
    get,
    group,
    round_half_up,
    items,
    nulls_first,
    filter_dicts,
    readable,
    register_expected,
    get_typed,
)

NODE_FIELDS = {
    "status": str,
    "progress": int,
    "online": bool,
    "error_type": str,
    "error_msg": str,
}
ROUTES = {
    "cluster_changes": """C/changes=deploy_changes C/provision C/deploy C/stop_deployment C/reset C/update
        /clusters=cluster_collection C=cluster_instance""",
    "network_configuration": "C/network_configuration/neutron C/network_configuration/nova_network",
    "network_verification": """C/network_configuration/neutron/verify=neutron
        C/network_configuration/nova_network/verify=nova_network""",
    "cluster_attributes": "C/attributes C/attributes/defaults=attributes_defaults",
    "orchestrator": "C/orchestrator/deployment=deployment_info C/orchestrator/provisioning=provisioning_info",
    "master_node_settings": "/settings=master_node_settings",
    "release_changes": "/releases=releases_collection /releases/[0-9]+=release_instance",
    "tasks_changes": "/tasks=tasks_collection /tasks/[0-9]+=task_instance",
}
TASK_GROUPS = {
    "cluster_changes": """deploy deployment provision node_deletion update cluster_deletion stop_deployment
        reset_environment""",
    "cluster_checking": "check_networks check_before_deployment verify_networks check_dhcp multicast_verification",
    "operations": "dump capacity_log",
}


def traverse_bottom_up(tasks):
    """Yield (task, children) for each parent task, descendants first, skipping tasks in a cycle."""
    children = group(tasks.values(), lambda task: task.parent_id)
    pending_ids = {task_id for task_id in tasks if children[task_id]}
    while ready_ids := [
        n
        for n in pending_ids
        if not any(child.id in pending_ids for child in children[n])
    ]:
        yield from ((tasks[task_id], children[task_id]) for task_id in ready_ids)
        pending_ids -= set(ready_ids)


@register_expected("task_id bigint, status string, progress int, message string")
def task_tree_rollup(t):
    def get_weight(task):
        return Fraction(
            Decimal(repr(coalesce(task.weight, 1.0))).quantize(
                Decimal("0.000001"), ROUND_HALF_UP
            )
        )

    tasks = {task.id: Record(task) for task in t.tasks}
    abort_candidates = []
    for task, children in traverse_bottom_up(tasks):
        if task.name == "verify_networks":
            continue
        if all(child.status == "ready" for child in children):
            messages = items(
                child.message
                for child in sorted(children, key=lambda child: nulls_first(child.ts))
            )
            task.update(status="ready", progress=100, message="\n".join(messages))
        elif failed := [child for child in children if child.status == "error"]:
            messages = sorted(
                {child.message for child in failed} - {None, "", "Task aborted"}
            )
            task.update(status="error", progress=100, message="\n".join(messages))
            abort_candidates += children
        else:
            reporting = [child for child in children if child.progress is not None]
            total = sum(map(get_weight, reporting))
            task["progress"] = (
                round_half_up(
                    sum(get_weight(c) * c.progress for c in reporting) / total
                )
                if total
                else 0
            )
    for child in abort_candidates:
        if child.status == "running":
            child.update(status="error", progress=100, message="Task aborted")
    return (
        (task.id, task.status, task.progress, task.message) for task in tasks.values()
    )


@register_expected(
    "task_id bigint, status string, progress int, error string, applied bigint"
)
def task_feedback_stream(t):
    tasks = {task.id: Record(task, applied=0) for task in t.tasks}
    for message in t.task_messages:
        if (
            message.node_id is None
            and message.task_id in tasks
            and (payload := readable(message.payload)) is not None
        ):
            task = tasks[message.task_id]
            task["applied"] += 1
            task["status"] = (
                payload["status"]
                if payload.get("status") in ("ready", "running", "error")
                else task.status
            )
            task["progress"] = coalesce(
                get_typed(payload, "progress", int), task.progress
            )
            task["error"] = coalesce(get_typed(payload, "error", str), task.error)
    for task, children in traverse_bottom_up(tasks):
        statuses = {child.status for child in children}
        if "error" in statuses:
            task.update(status="error", progress=100)
        elif statuses == {"ready"} and task.name != "verify_networks":
            task.update(status="ready", progress=100)
    return (
        (task.id, task.status, task.progress, task.error, task.applied)
        for task in tasks.values()
    )


def is_failure(payload):
    return payload.get("online") is False or (
        payload.get("status") == "error" and "progress" in payload
    )


@register_expected(
    "node_id bigint, status string, progress int, online boolean, error_type string, error_msg string, applied bigint"
)
def node_status_stream(t):
    nodes = {node.id: Record(node, applied=0) for node in t.nodes}
    for message in t.task_messages:
        node, payload = nodes.get(message.node_id), readable(message.payload)
        if (
            not node
            or payload is None
            or message.method not in ("deploy_resp", "provision_resp")
        ):
            continue
        node["applied"] += 1
        fields = {
            name: get_typed(payload, name, dtype)
            for name, dtype in NODE_FIELDS.items()
            if name in payload
        }
        if message.method == "deploy_resp":
            node.update(fields | ({"progress": 100} if is_failure(payload) else {}))
            if payload.get("online") is False and not node.error_msg:
                node["error_msg"] = "Node is offline"
        elif payload.get("status") == "error":
            node.update(
                status="error",
                progress=100,
                error_type="provision",
                error_msg=fields.get("error_msg", "Unknown error"),
            )
        else:
            node.update(status=fields.get("status"), progress=fields.get("progress"))
    return (
        (node.id, *(node[name] for name in NODE_FIELDS), node.applied)
        for node in nodes.values()
    )


@register_expected(
    """task_id bigint, node_id bigint, message string, cluster_id bigint, raised_at timestamp, date_text string,
    time_text string, status string, unread_in_cluster bigint"""
)
def notification_feed_stream(t):
    statuses, feed = {}, {}
    for _, _, body in t.requests("PUT", "/api/notifications"):
        statuses |= {
            (get_typed(i, "task_id", int), get_typed(i, "node_id", int)): i.get(
                "status"
            )
            for i in filter_dicts(body)
        }
    for message in t.task_messages:
        task = t.by_id("tasks").get(message.task_id)
        payload = readable(message.payload) or {}
        if (
            task
            and message.node_id in t.by_id("nodes")
            and message.method == "deploy_resp"
            and is_failure(payload)
        ):
            text = get_typed(payload, "error_msg", str) or (
                "Node is offline" if payload.get("online") is False else "Unknown error"
            )
            status = (
                "read"
                if statuses.get((task.id, message.node_id)) == "read"
                else "unread"
            )
            feed.setdefault(
                (task.id, message.node_id, text), (task.cluster_id, message.ts, status)
            )
    unread_counts = Counter(
        cluster_id for cluster_id, _, status in feed.values() if status == "unread"
    )
    for key, (cluster_id, ts, status) in feed.items():
        yield *key, cluster_id, ts, f"{ts:%d-%m-%Y}", f"{ts:%H:%M:%S}", status, unread_counts[
            cluster_id
        ]


@register_expected(
    "cluster_id bigint, role string, role_status int, last_task_id bigint, events bigint"
)
def service_state_stream(t):
    states = {}
    for task in sorted(t.tasks, key=lambda task: nulls_first(task.ts)):
        cluster = t.by_id("clusters").get(task.cluster_id)
        payload = readable(task.payload)
        role = get_typed(payload, "role", str)
        action = get(payload, "action")
        if (
            cluster
            and role not in (None, "all")
            and action in ("start", "started", "stop")
        ):
            event_count = states.get((cluster.id, role), [0])[-1]
            if task.status == "error":
                status = {"stop": 2, "started": 3, "start": 1}[action]
            else:
                status = (
                    2
                    if action != "stop"
                    else 3 if cluster.cluster_type == 5 and event_count else 1
                )
            states[cluster.id, role] = status, task.id, event_count + 1
    return ((*key, *state) for key, state in states.items())


@register_expected(
    "kind string, id bigint, status string, progress int, error_type string, release_id bigint"
)
def task_outcome_apply(t):
    outcomes = {
        ("deploy", "ready"): ("operational", "deploying", None),
        ("deploy", "error"): ("error", None, None),
        ("deployment", "error"): ("error", "deploying", "deploy"),
        ("provision", "error"): ("error", "provisioning", "provision"),
        ("stop_deployment", "ready"): ("stopped", None, None),
        ("stop_deployment", "error"): ("error", None, None),
        ("update", "ready"): ("operational", None, None),
        ("update", "error"): ("update_error", "deploying", "deploy"),
    }
    for cluster in t.clusters:
        nodes = t.nodes_of(cluster)
        finished = [
            task
            for task in t.by("tasks", "cluster_id")[cluster.id]
            if (task.name, task.status) in outcomes
        ]
        task = max(
            finished, key=lambda task: (nulls_first(task.ts), task.id), default=Record()
        )
        status, in_progress_status, error_type = outcomes.get(
            (task.name, task.status), (cluster.status, None, None)
        )
        children = {
            (child.name, child.status)
            for child in t.by("tasks", "parent_id").get(task.id, [])
        }
        if (task.name, task.status) == ("deploy", "error") and cluster.status in (
            "new",
            "stopped",
        ):
            failed_checks = children & {
                ("check_before_deployment", "error"),
                ("check_networks", "error"),
            }
            if failed_checks and not any(node.status == "ready" for node in nodes):
                status = cluster.status
        new_release_id = (
            cluster.pending_release_id
            if (task.name, task.status) == ("update", "ready")
            else None
        )
        yield "cluster", cluster.id, status, None, None, coalesce(
            new_release_id, cluster.release_id
        )
        for node in nodes:
            final_state = (
                ("error", 0, error_type)
                if error_type
                else ("ready", 100, node.error_type)
            )
            yield "node", node.id, *(
                final_state
                if node.status == in_progress_status
                else (node.status, node.progress, node.error_type)
            ), None


@register_expected(
    "task_id bigint, requested int, found int, missing_ids array<bigint>, foreign_ids array<bigint>"
)
def task_node_lookup(t):
    nodes = t.by_id("nodes")
    for task in t.tasks:
        if node_ids := sorted(set(items(task.node_ids))):
            found = [node_id for node_id in node_ids if node_id in nodes]
            foreign = [
                node_id
                for node_id in found
                if nodes[node_id].cluster_id != task.cluster_id
            ]
            yield task.id, len(node_ids), len(found), [
                node_id for node_id in node_ids if node_id not in nodes
            ], foreign


@register_expected(
    "cluster_id bigint, deployment_progress int, provisioning_progress int"
)
def rollout_progress(t):
    for cluster in t.clusters:
        nodes = t.nodes_of(cluster)
        deployment = [0 for node in nodes if node.status in ("discover", "provisioned")]
        deployment += [
            node.progress or 0
            for node in nodes
            if node.status in ("deploying", "ready")
        ]
        deployment += [100 for node in nodes if node.online is False]
        provisioning = [
            node.progress or 0
            for node in nodes
            if node.status in ("provisioning", "provisioned")
        ]
        yield cluster.id, *(
            int(Fraction(sum(values), len(values))) if values else None
            for values in (deployment, provisioning)
        )


@register_expected(
    "cluster_id bigint, failed_nodes bigint, names string, details string"
)
def failure_digest(t):
    for cluster in t.clusters:
        candidates = [
            node
            for node in t.nodes_of(cluster)
            if node.error_type in ("deploy", "provision")
        ]
        if failed := [
            node
            for node in candidates
            if node.status == "error" or node.online is False
        ]:
            names = [f"'{node.name or ''}'" for node in failed]
            details = [
                f"{name}: {coalesce(node.error_msg, 'Unknown error')}"
                for name, node in zip(names, failed)
            ]
            yield cluster.id, len(failed), ", ".join(names), "\n".join(details)


@register_expected(
    """seq bigint, action_group string, action_name string, cluster_id bigint, actor_id string, ts timestamp,
    end_ts timestamp, status string, message string"""
)
def request_audit_log(t):
    write_requests = [
        request
        for request in t.api_requests
        if request.method in ("POST", "PUT", "DELETE", "PATCH")
    ]
    for action_group, routes in ROUTES.items():
        for url_suffix, _, name in (route.partition("=") for route in routes.split()):
            pattern = re.compile(
                url_suffix.replace("C", "/clusters/([0-9]+)") + r"/?\Z"
            )
            for r in write_requests:
                if match := pattern.search(r.url):
                    cluster_id = first(
                        number for number in map(int, match.groups()) if number < 2**63
                    )
                    actor_id = (
                        hashlib.sha256(r.token.encode()).hexdigest()
                        if r.token
                        else None
                    )
                    message = None if (r.status or "").startswith("20") else r.response
                    action = action_group, name or url_suffix.split("/")[-1]
                    yield r.seq, *action, cluster_id, actor_id, r.ts, r.end_ts, r.status, message


@register_expected(
    "external_id bigint, site_uid string, chunk_no bigint, action_name string, actor_id string, ts timestamp"
)
def audit_export_unsent(t):
    sent_seqs = {
        request.seq
        for request in t.api_requests
        if set(items(request.acks)) - {"failed"}
    }
    for position, row in enumerate(
        sorted(row for row in request_audit_log(t) if row[0] not in sent_seqs)
    ):
        yield row[0], "site-1", position // 100 + 1, row[2], row[4], row[5]


@register_expected(
    """task_id bigint, action_group string, action_name string, cluster_id bigint, started_at timestamp,
    ended_at timestamp, ended_with string, subtask_ids array<bigint>, answered_node_ids array<bigint>"""
)
def task_audit_log(t):
    groups = {
        name: action_group
        for action_group, names in TASK_GROUPS.items()
        for name in names.split()
    }
    for task in t.tasks:
        messages = t.by("task_messages", "task_id")[task.id]
        status_events = [
            (m.ts, get(readable(m.payload), "status"))
            for m in reversed(messages)
            if m.node_id is None
        ]
        terminal_event = first(
            (event for event in status_events if event[1] in ("ready", "error")),
            (None, None),
        )
        related_ids = [c.id for c in t.by("tasks", "parent_id")[task.id]], sorted(
            set(items(m.node_id for m in messages))
        )
        if task.name in groups:
            yield task.id, groups[
                task.name
            ], task.name, task.cluster_id, task.ts, *terminal_event, *related_ids


@register_expected("task_id bigint, redacted string")
def task_payload_redaction(t):
    def redact(value, allowed_paths):
        if [] in allowed_paths:
            return value
        if isinstance(value, list):
            return [redact(item, allowed_paths) for item in value]
        if not isinstance(value, dict):
            return None
        subpaths = defaultdict(list)
        for head, *tail in allowed_paths:
            subpaths[head].append(tail)
        return {
            k: redact(v, subpaths[k] or subpaths["*"])
            for k, v in value.items()
            if subpaths[k] or subpaths["*"]
        }

    extra_paths = {
        "verify_networks check_dhcp multicast_verification": "",
        "node_deletion cluster_deletion reset_environment stop_deployment": "args.nodes.id args.nodes.roles",
        "provision deployment update": "args.settings.debug args.settings.*.enabled",
    }
    common = "method respond_to api_version args.task_uuid args.nodes.uid"
    allowlists = {
        name: f"{common} {extra}".split()
        for names, extra in extra_paths.items()
        for name in names.split()
    }
    for task in t.tasks:
        payload = readable(task.payload) if task.name in allowlists else None
        yield task.id, (
            None
            if payload is None
            else canonical(
                redact(payload, [path.split(".") for path in allowlists[task.name]])
            )
        )


@register_expected(
    """day date, method string, route string, requests bigint, timed bigint, p50_us bigint, p95_us bigint,
    p99_us bigint, actors bigint"""
)
def request_latency_profile(t):
    """Yield daily request statistics, with the full sorted list of durations in each percentile column."""
    for key, rows in group(
        t.api_requests, lambda r: (r.ts.date(), r.method, re.sub("[0-9]+", "N", r.url))
    ).items():
        durations = sorted(
            (r.end_ts - r.ts) // timedelta(microseconds=1)
            for r in rows
            if r.end_ts and r.end_ts >= r.ts
        )
        yield *key, len(rows), len(durations), *[durations] * 3, len(
            {request.token for request in rows if request.token}
        )
