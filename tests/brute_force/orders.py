import math
from datetime import timedelta

from tests.brute_force.deployment import (
    dependency_levels,
    deployment_plan,
    disk_layout_plan,
    graphs,
    holders,
    step_targets,
)
from tests.brute_force.network import admin_interfaces
from tests.brute_force.settings import expanded_defaults
from tests.brute_force.terms import (
    first,
    group,
    held,
    is_ha,
    items,
    parse_json,
    register_expected,
    get_typed,
)


@register_expected(
    """task_id bigint, cluster_id bigint, action string, node_id bigint, reason string, status string, progress int,
    pending_addition boolean, roles array<string>, pending_roles array<string>, sent_status string"""
)
def selected_nodes_rollout(t):
    nodes = t.by_id("nodes")
    for task in t.tasks:
        cluster, request = t.by_id("clusters").get(task.cluster_id), (
            task.id,
            task.cluster_id,
            task.name,
        )
        if (
            not cluster
            or task.name not in ("provision", "deployment")
            or task.status != "running"
        ):
            continue
        reasons = dict.fromkeys(items(task.node_ids), "selected")
        if unknown_ids := set(reasons) - set(nodes):
            yield from (
                (*request, node_id, "unknown", *[None] * 6) for node_id in unknown_ids
            )
            continue
        if (
            task.name == "deployment"
            and is_ha(cluster)
            and any("controller" in held(nodes[n]) for n in reasons)
        ):
            reasons = {
                node.id: "ha_controller"
                for node in holders(t, cluster.id, "controller")
            } | reasons
        for node in map(nodes.get, reasons):
            if task.name == "provision":
                role_lists = (
                    sorted(set(items(roles)))
                    for roles in (node.roles, node.pending_roles)
                )
                yield *request, node.id, reasons[
                    node.id
                ], "provisioning", 0, False, *role_lists, node.status
            else:
                sent_status = (
                    "provisioned" if node.status == "deploying" else node.status
                )
                yield *request, node.id, reasons[node.id], "deploying", 0, False, held(
                    node
                ), [], sent_status


@register_expected(
    "cluster_id bigint, stage string, step string, node_id bigint, type string, position int, cyclic boolean"
)
def stage_plan(t):
    deployed = {row[0]: row[1] for row in deployment_plan(t) if row[4]}
    levels = {row[:2]: row for row in dependency_levels(t)}
    targets = group(
        (row for row in step_targets(t) if row[2] is None or row[2] in deployed),
        lambda row: row[:2],
    )
    for cluster_id, steps, edges in (
        graph for graph in graphs(t) if graph[0] in deployed.values()
    ):
        if levels[cluster_id, first(steps)][4]:
            yield cluster_id, *[None] * 5, True
            continue
        executable_steps = (
            name for name in sorted(steps) if steps[name].type not in ("group", "stage")
        )
        targeted_steps = [
            name for name in executable_steps if targets[cluster_id, name]
        ]
        targeted_steps.sort(key=lambda name: levels[cluster_id, name][2])
        for stage in ("pre_deployment", "post_deployment"):
            for position, name in enumerate(
                (name for name in targeted_steps if (name, stage) in edges), 1
            ):
                for target in targets[cluster_id, name]:
                    yield cluster_id, stage, name, target[2], steps[
                        name
                    ].type, position, False


@register_expected(
    """node_id bigint, release_id bigint, profile string, mirror_url string, fqdn string, power_address string,
    boot_mac string, kernel_params string, spaces array<struct<disk: string, volume: string, size_mib: bigint>>,
    status string, progress int, pending_addition boolean"""
)
def bare_metal_install(t):
    macs = {row[0]: row[5] for row in admin_interfaces(t)}
    layouts = group(sorted(disk_layout_plan(t)), lambda row: row[0])
    params = "console=ttyS0,9600 console=tty0 biosdevname=0 crashkernel=none rootdelay=90 nomodeset"
    for node in t.nodes:
        if node.cluster_id is None and (release := t.by_id("releases").get(1)):
            source = (
                get_typed(expanded_defaults(release), path, str)
                for path in ("boot.profile", "mirror.url")
            )
            fqdn = None if node.name is None else f"{node.name}.fleet.test"
            volumes = items(node.volumes) or [
                (disk, volume, size) for _, _, volume, disk, size in layouts[node.id]
            ]
            yield node.id, 1, *source, fqdn, node.power_ip, macs.get(
                node.id
            ), params, volumes, "provisioning", 0, False


@register_expected(
    """cluster_id bigint, method string, succeeded bigint, failed bigint, unfinished bigint, mean_seconds double,
    median_seconds double, p95_seconds double, slowest_node_id bigint"""
)
def rollout_durations(t):
    def get_run_outcome(messages):
        for message in messages:
            if (status := get_typed(parse_json(message.payload), "status", str)) in (
                "error",
                "ready",
                "provisioned",
            ):
                return (
                    "failed"
                    if status == "error"
                    else (message.ts - messages[0].ts) / timedelta(seconds=1)
                )
        return "unfinished"

    tasks = t.by_id("tasks")
    methods = ("deploy_resp", "provision_resp")
    responses = (
        m
        for m in t.task_messages
        if m.task_id in tasks and m.node_id in t.by_id("nodes") and m.method in methods
    )
    runs = group(
        responses, lambda message: (message.task_id, message.node_id, message.method)
    ).values()
    for key, group_runs in group(
        runs, lambda run: (tasks[run[0].task_id].cluster_id, run[0].method)
    ).items():
        outcomes = list(map(get_run_outcome, group_runs))
        succeeded = sorted(
            (outcome, -run[0].node_id)
            for outcome, run in zip(outcomes, group_runs)
            if isinstance(outcome, float)
        )
        durations, metrics = [duration for duration, _ in succeeded], [None] * 4
        if succeeded:
            percentiles = (
                durations[math.ceil(len(succeeded) * percent / 100) - 1]
                for percent in (50, 95)
            )
            metrics = [sum(durations) / len(succeeded), *percentiles, -succeeded[-1][1]]
        yield *key, len(succeeded), outcomes.count("failed"), outcomes.count(
            "unfinished"
        ), *metrics


@register_expected(
    "release_id bigint, name string, version string, duplicate_of bigint, clusters bigint, can_delete boolean"
)
def release_catalog_audit(t):
    for release in t.releases:
        duplicate_ids = (
            r.id
            for r in t.by("releases", "name")[release.name]
            if r != release and r.version == release.version
        )
        cluster_count = len(t.by("clusters", "release_id")[release.id])
        yield release.id, release.name, release.version, first(
            duplicate_ids
        ), cluster_count, not cluster_count
