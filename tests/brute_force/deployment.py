import functools
import re
from collections import Counter, defaultdict

from tests.brute_force.inventory import get_error_type, work_flags
from tests.brute_force.network import (
    address_allocation,
    network_plan_check,
    free_pool_ranges,
    vip_allocation,
)
from tests.brute_force.settings import can_upgrade
from tests.brute_force.terms import (
    Record,
    canonical,
    coalesce,
    first,
    get,
    group,
    held,
    holds,
    is_ha,
    items,
    nics,
    nulls_last,
    filter_dicts,
    readable,
    register_expected,
    get_typed,
)


def disks(node):
    sorted_disks = sorted(
        items(get(node, "meta.disks")), key=lambda disk: nulls_last(disk.name)
    )
    return [
        Record(name=disk.name, mib=(disk.size or 0) // 2**20) for disk in sorted_disks
    ]


def swap(node):
    ram = (get(node, "meta.memory.total") or 0) // 2**20
    return (
        2 * ram
        if ram <= 2048
        else ram if ram <= 8192 else ram // 2 if ram <= 65536 else 4096
    )


def demands(t, node):
    if not disks(node):
        return []
    roles = t.roles_of(t.by_id("clusters").get(node.cluster_id, Record()))
    volumes = {}
    for role in held(node):
        for volume in items(get(roles.get(role), "volumes")):
            if volume.volume is not None:
                volumes.setdefault(volume.volume, Record(volume))
    defaults = [
        Record(volume="os", type="vg", policy="min"),
        Record(volume="soft", type="vg", policy="all", min_mib=10240),
    ]
    required_volumes = list(volumes.values()) or defaults
    base_root_mib = disks(node)[0].mib // 5
    root_mib = (
        15360
        if base_root_mib < 15360
        else 102400 if base_root_mib > 51200 else base_root_mib
    )
    for volume in required_volumes:
        volume["min_mib"] = (
            root_mib + swap(node) if volume.volume == "os" else volume.min_mib or 0
        )
        if volume.policy == "full-disk" and len(disks(node)) == 1:
            volume["policy"] = "all"
    return required_volumes


@register_expected(
    "node_id bigint, volume string, position int, type string, policy string, min_mib bigint"
)
def volume_demands(t):
    return (
        (n.id, v.volume, k, v.type, v.policy, v.min_mib)
        for n in t.nodes
        for k, v in enumerate(demands(t, n), 1)
    )


@register_expected(
    "node_id bigint, disk_no int, volume string, disk string, size_mib bigint"
)
def disk_layout_plan(t):
    def allocate(drives, volume, remaining_mib):
        for drive in drives:
            if (allocated_mib := min(remaining_mib, drive.mib)) > 0:
                remaining_mib, drive["mib"] = (
                    remaining_mib - allocated_mib,
                    drive.mib - allocated_mib,
                )
                drive.setdefault("shares", {})[volume.volume] = allocated_mib

    for node in t.nodes:
        drives, volumes = disks(node), demands(t, node)
        for disk_no, drive in enumerate(drives):
            for reserved_mib in (
                300,
                0 if disk_no else 500,
                64 * sum(volume.type == "vg" for volume in volumes),
            ):
                drive["mib"] -= reserved_mib if reserved_mib <= drive.mib else 0
        by_policy = group(volumes, lambda volume: volume.policy)
        for volume in by_policy["min"]:
            allocate(drives, volume, volume.min_mib)
        for volume in by_policy["full-disk"][:1]:
            allocate([drive for drive in drives if not drive.shares], volume, 2**80)
        free_mib = sum(drive.mib for drive in drives)
        for volume in by_policy["all"]:
            allocate(
                drives,
                volume,
                (
                    free_mib
                    if volume is by_policy["all"][-1]
                    else free_mib // len(by_policy["all"])
                ),
            )
        for disk_no, drive in enumerate(drives, 1):
            yield from (
                (node.id, disk_no, name, drive.name, size)
                for name, size in (drive.shares or {}).items()
            )


@register_expected(
    "node_id bigint, volume string, size_mib bigint, disks int, resized boolean, root_mib bigint, cache_bytes bigint"
)
def storage_summary(t):
    requested_sizes = {}
    for _, node_id, body in t.requests("PUT", "/api/nodes/ID/disks"):
        for item in filter_dicts(body):
            if coalesce(get_typed(item, "size_mib", int), -1) >= 0:
                requested_sizes[
                    node_id,
                    get_typed(item, "volume", str),
                    get_typed(item, "disk", str),
                ] = item["size_mib"]
    for node in t.nodes:
        layout = defaultdict(Counter)
        for part in items(node.volumes):
            if None not in (part.disk, part.volume):
                layout[part.volume][part.disk] += part.size_mib or 0
        for volume, stored_sizes in layout.items():
            sizes = [
                requested_sizes.get((node.id, volume, disk), size)
                for disk, size in stored_sizes.items()
            ]
            yield (
                *(node.id, volume, sum(sizes), sum(size > 0 for size in sizes)),
                any(
                    (node.id, volume, disk) in requested_sizes for disk in stored_sizes
                ),
                sum(sizes) - swap(node) if volume == "os" else None,
                max(sum(sizes) * 2**20 // 10, 5 * 2**30) if volume == "image" else None,
            )


@register_expected("node_id bigint, rule string, subject string, cluster_id bigint")
def disk_audit(t):
    for node, cluster in t.cluster_nodes:
        drives, volumes, layout, violations = (
            disks(node),
            demands(t, node),
            items(node.volumes),
            set(),
        )
        required_mib = 800 * sum(drive.mib >= 1 for drive in drives) + sum(
            volume.min_mib for volume in volumes
        )
        if not drives:
            violations.add(("no_disk", ""))
        elif sum(drive.mib for drive in drives) < required_mib:
            violations.add(("too_small", ""))
        if drives and layout:
            for name in items(drive.name for drive in drives):
                if sum(p.size_mib or 0 for p in layout if p.disk == name) > sum(
                    d.mib for d in drives if d.name == name
                ):
                    violations.add(("overfull_disk", name))
            for volume in volumes:
                if (
                    sum(
                        part.size_mib or 0
                        for part in layout
                        if part.volume == volume.volume
                    )
                    < volume.min_mib
                ):
                    violations.add(("below_minimum", volume.volume))
            os_name = get(
                t.by_id("releases").get(cluster.release_id), "operating_system", ""
            )
            os_disks = set(
                items(
                    part.disk
                    for part in layout
                    if part.volume == "os" and (part.size_mib or 0) > 0
                )
            )
            if os_name.lower() == "ubuntu" and len(os_disks) > 1:
                violations.add(("os_split", ""))
        yield from ((node.id, *violation, cluster.id) for violation in violations)


@register_expected(
    "node_id bigint, rule string, role string, other_role string, cluster_id bigint"
)
def role_audit(t):
    for cluster in t.clusters:
        rules = t.roles_of(cluster)
        settings = readable(cluster.editable_attrs)
        for node in t.nodes_of(cluster):
            for role in held(node):
                if role not in rules:
                    yield node.id, "unknown_role", role, "", cluster.id
                    continue
                conflicting_roles = set(items(rules[role].conflicts)) & set(
                    held(node)
                ) - {role}
                yield from (
                    (node.id, "conflict", role, other_role, cluster.id)
                    for other_role in conflicting_roles
                )
                if rules[role].depends is not None and not holds(
                    rules[role].depends, settings
                ):
                    yield node.id, "unmet_condition", role, "", cluster.id


def holders(t, cluster_id, role):
    return [
        node
        for node in t.by("nodes", "cluster_id")[cluster_id]
        if not node.pending_deletion and role in held(node)
    ]


@register_expected(
    "cluster_id bigint, role string, limit_type string, limit_value int, nodes bigint"
)
def role_limit_audit(t):
    for cluster in t.clusters:
        settings = readable(cluster.editable_attrs)
        for role in t.roles_of(cluster).values():
            count = len(holders(t, cluster.id, role.name))
            for limit_type, pick_strictest in (
                ("min", max),
                ("max", min),
                ("recommended", max),
            ):
                limits = [
                    limit
                    for limit in items(role.limits)
                    if limit[limit_type] is not None
                ]
                overrides = [
                    limit[limit_type]
                    for limit in limits
                    if holds(limit.condition, settings)
                ]
                limit_value = pick_strictest(
                    overrides
                    or [
                        limit[limit_type] for limit in limits if limit.condition is None
                    ],
                    default=count,
                )
                if count > limit_value if limit_type == "max" else count < limit_value:
                    yield cluster.id, role.name, limit_type, limit_value, count


@register_expected(
    "cluster_id bigint, role string, node_id bigint, reason string, primary_role string"
)
def primary_election(t):
    for cluster in filter(is_ha, t.clusters):
        for role in (
            name for name, rules in t.roles_of(cluster).items() if rules.has_primary
        ):
            nodes = holders(t, cluster.id, role)
            candidates = [
                (node.id, "kept") for node in nodes if role in items(node.primary_roles)
            ]
            candidates += [
                (node.id, "ready") for node in nodes if node.status == "ready"
            ] + [(n.id, "first") for n in nodes]
            yield from (
                (cluster.id, role, *candidate, f"primary-{role}")
                for candidate in candidates[:1]
            )


@register_expected(
    """node_id bigint, cluster_id bigint, to_delete boolean, to_provision boolean, deploy_reason string,
    roles_after array<string>"""
)
def deployment_plan(t):
    for cluster in t.clusters:
        nodes, rules = t.nodes_of(cluster), t.roles_of(cluster)
        reasons = {
            node.id: "changed"
            for node in nodes
            if node.pending_addition or work_flags(node)[2]
        }
        deployed, stale = {role for node in nodes for role in items(node.roles)}, set()
        for role in {
            role
            for node in nodes
            if node.id in reasons
            for role in items(node.pending_roles)
        } & set(rules):
            stale.update(
                items(rules[role].update_required),
                [] if role in deployed else items(rules[role].update_once),
            )
        reasons = {
            node.id: "dependent" for node in nodes if stale & set(items(node.roles))
        } | reasons
        if is_ha(cluster) and any(
            "controller" in held(node) for node in nodes if node.id in reasons
        ):
            reasons = {
                node.id: "ha_controller"
                for node in holders(t, cluster.id, "controller")
            } | reasons
        for node in nodes:
            actions = *work_flags(node)[:2], reasons.get(node.id)
            if any(actions):
                yield node.id, cluster.id, *actions, (
                    held(node) if node.id in reasons else sorted(set(items(node.roles)))
                )


@register_expected("cluster_id bigint, ready boolean, blockers array<string>")
def deployment_readiness(t):
    def is_pool_too_small(network, cluster):
        group_nodes = [
            node
            for node in t.nodes_of(cluster)
            if node.group_id is not None and node.group_id == network.group_id
        ]
        needs_vip = is_ha(cluster) and any(
            "controller" in held(node) for node in group_nodes
        )
        return (
            sum(hi - lo + 1 for lo, hi in free_pool_ranges(network))
            < len(group_nodes) + needs_vip
        )

    disk_violation_ids = {row[0] for row in disk_audit(t)}
    for cluster in t.clusters:
        nodes, storage = (
            t.nodes_of(cluster),
            get_typed(readable(cluster.editable_attrs), "storage", dict) or {},
        )
        size = get(storage, "osd_pool_size.value")
        replicas = (
            int(size)
            if type(size) is int or (type(size) is str and re.fullmatch("[0-9]+", size))
            else 0
        )
        uses_ceph = any(
            "_ceph" in name and get(setting, "value") is True
            for name, setting in storage.items()
        )
        unprovisioned_ids = {
            n.id
            for n in nodes
            if n.status in ("discover", "provisioning", "removing")
            or get_error_type(n) == "provision"
        }
        controllers = [node for node in nodes if "controller" in held(node)]
        blockers = {
            "offline_nodes": any(
                not n.pending_deletion and n.online is False and n.status != "ready"
                for n in nodes
            ),
            "disk_space": disk_violation_ids & unprovisioned_ids,
            "too_few_osds": uses_ceph
            and sum("ceph-osd" in held(node) for node in nodes) < replicas,
        }
        if cluster.cluster_type == 1:
            all_controllers_pending = all(
                node.pending_addition or node.pending_deletion for node in controllers
            )
            blockers["no_controller"] = not controllers
            blockers["no_deployed_controller"] = (
                cluster.status in ("operational", "error", "update_error")
                and all_controllers_pending
            )
            blockers["public_pool"] = any(
                n.name == "public" and is_pool_too_small(n, cluster)
                for n in t.networks_of(cluster)
            )
        yield cluster.id, not any(blockers.values()), sorted(
            name for name, applies in blockers.items() if applies
        )


@register_expected(
    "node_id bigint, cluster_id bigint, overridden boolean, manifest string"
)
def provisioning_manifests(t):
    defaults = {
        c.id: get_typed(readable(c.editable_attrs), "kernel_params.kernel.value", str)
        for c in t.clusters
    }
    for node in t.nodes:
        interfaces = [nic for nic in nics(node) if nic.mac is not None]
        generated = {
            "uid": str(node.id),
            "hostname": coalesce(
                node.fqdn, None if node.name is None else f"{node.name}.fleet.test"
            ),
            "power_address": node.power_ip,
            "kernel_params": node.kernel_params or defaults.get(node.cluster_id),
            "udevrules": ",".join(f"{nic.mac}_{nic.name}" for nic in interfaces),
            "interfaces": {nic.name: nic.mac for nic in reversed(interfaces)},
            "spaces": items(node.volumes),
        }
        override = readable(node.replaced_info)
        yield node.id, node.cluster_id, bool(override), canonical(override or generated)


@functools.cache
def graphs(t):
    """Return each cluster's dependency graph as a (cluster ID, steps by name, edges) tuple."""

    def iter_edges(row):
        yield from (
            (name, row.step) for name in items(row.requires) + items(row.member_steps)
        )
        yield from (
            (row.step, name)
            for name in items(row.required_for)
            + items(row.in_groups)
            + items([row.stage])
        )

    return [
        (
            cluster_id,
            {row.step: row for row in rows},
            {edge for row in rows for edge in iter_edges(row)},
        )
        for cluster_id, rows in group(
            t.deploy_steps, lambda row: row.cluster_id
        ).items()
    ]


def reach(start, edges):
    visited = {start}
    while frontier := {dst for src, dst in edges if src in visited} - visited:
        visited |= frontier
    return visited


def topological_layers(vertices, edges):
    """Yield topological layers by repeatedly removing the vertices with no incoming edges."""
    vertices = set(vertices)
    while layer := vertices - {dst for src, dst in edges if src in vertices}:
        yield layer
        vertices -= layer


@register_expected(
    "cluster_id bigint, from_step string, to_step string, dangling boolean"
)
def dependency_edges(t):
    return (
        (cluster_id, *edge, not set(edge) <= set(steps))
        for cluster_id, steps, edges in graphs(t)
        for edge in edges
    )


@register_expected(
    "cluster_id bigint, step string, level int, defined boolean, cyclic boolean"
)
def dependency_levels(t):
    for cluster_id, steps, edges in graphs(t):
        names = set(steps).union(*edges)
        levels = {
            name: level
            for level, layer in enumerate(topological_layers(names, edges))
            for name in layer
        }
        yield from (
            (
                cluster_id,
                name,
                levels.get(name),
                name in steps,
                len(levels) < len(names),
            )
            for name in names
        )


@register_expected("cluster_id bigint, step string, type string, skipped boolean")
def dependency_slice(t):
    for cluster_id, steps, edges in graphs(t):
        for name in reach("prepare", edges) & reach(
            "deploy", {edge[::-1] for edge in edges}
        ):
            step_type = get(steps.get(name), "type")
            yield cluster_id, name, step_type, step_type not in (
                "group",
                "stage",
            ) and not name.startswith("install_")


@register_expected("cluster_id bigint, step string, node_id bigint, matched_by string")
def step_targets(t):
    for cluster_id, steps, _ in graphs(t):
        nodes = t.by("nodes", "cluster_id")[cluster_id]
        for name, step in steps.items():
            roles = set(items(step.roles))
            if "*" in roles:
                yield from ((cluster_id, name, node.id, "all") for node in nodes)
            elif "master" in roles:
                yield cluster_id, name, None, "master"
            else:
                yield from (
                    (cluster_id, name, node.id, "role")
                    for node in nodes
                    if roles & set(held(node))
                )


@register_expected(
    "cluster_id bigint, group_name string, node_id bigint, role string, wave bigint"
)
def rollout_waves(t):
    for cluster_id, steps, all_edges in graphs(t):
        groups = {
            name: step for name, step in sorted(steps.items()) if step.type == "group"
        }
        edges = {edge for edge in all_edges if set(edge) <= set(groups)}
        topological_order = [
            name for layer in topological_layers(groups, edges) for name in layer
        ]
        if len(topological_order) < len(groups):
            continue
        units = {
            name: [
                (name, node.id, role)
                for role in sorted(set(items(step.roles)))
                for node in holders(t, cluster_id, role)
            ]
            for name, step in groups.items()
        }
        phases, waves = {}, []
        for name in filter(units.get, topological_order):
            phases[name] = 1 + max(
                phases.get(upstream, 0)
                for upstream in reach(name, {edge[::-1] for edge in edges})
            )
        for phase in sorted(set(phases.values())):
            serial = []
            batched = []
            units_per_node = Counter()
            parallel = defaultdict(list)
            for name in (name for name in groups if phases.get(name) == phase):
                if groups[name].strategy == "one_by_one":
                    serial += [[unit] for unit in units[name]]
                elif (size := groups[name].amount or 0) > 0:
                    batched += [
                        units[name][start : start + size]
                        for start in range(0, len(units[name]), size)
                    ]
                else:
                    for unit in units[name]:
                        units_per_node[unit[1]] += 1
                        parallel[units_per_node[unit[1]]].append(unit)
            waves += [*serial, *batched, *parallel.values()]
        yield from (
            (cluster_id, *unit, 100 * wave_no)
            for wave_no, wave in enumerate(waves, 1)
            for unit in wave
        )


@register_expected(
    """cluster_id bigint, outcome string, to_delete bigint, to_provision bigint, to_deploy bigint,
    new_addresses bigint, primaries bigint, waves bigint"""
)
def apply_cluster_changes(t):
    plans = group(deployment_plan(t), lambda row: row[1])
    blocked_ids = {row[0] for row in deployment_readiness(t) if not row[1]}
    blocked_ids |= {row[0] for row in network_plan_check(t) if row[-1] == "error"}
    blocked_ids -= {row[1] for row in provisioning_manifests(t) if row[2]}
    addresses = Counter(
        t.by_id("nodes")[row[0]].cluster_id
        for row in address_allocation(t)
        if row[3] == "new"
    )
    addresses += Counter(row[1] for row in vip_allocation(t) if row[3] == "new")
    primaries = Counter(map(first, primary_election(t)))
    waves = Counter(map(first, {(row[0], row[4]) for row in rollout_waves(t)}))
    for cluster in t.clusters:
        if cluster.id not in plans:
            yield cluster.id, "no_changes", *[0] * 6
        elif cluster.cluster_type == 1 and cluster.id in blocked_ids:
            yield cluster.id, "blocked", *[0] * 6
        else:
            action_counts = (
                sum(bool(row[column]) for row in plans[cluster.id])
                for column in (2, 3, 4)
            )
            yield cluster.id, "planned", *action_counts, addresses[
                cluster.id
            ], primaries[cluster.id], waves[cluster.id]


@register_expected(
    "node_id bigint, cluster_id bigint, roles array<string>, gained array<string>"
)
def role_promotion(t):
    for node_id, cluster_id, _, _, reason, roles in deployment_plan(t):
        if reason:
            yield node_id, cluster_id, roles, [
                role
                for role in roles
                if role not in items(t.by_id("nodes")[node_id].roles)
            ]


@register_expected(
    "release_id bigint, role string, listed boolean, clusters bigint, nodes bigint, removable boolean"
)
def release_role_usage(t):
    listed = {
        (release.id, role.name)
        for release in t.releases
        for role in items(release.roles)
    }
    usage = defaultdict(list)
    for node, cluster in t.cluster_nodes:
        for role in held(node):
            usage[cluster.release_id, role].append(cluster.id)
    return (
        (*key, key in listed, len(set(usage[key])), len(usage[key]), not usage[key])
        for key in listed | set(usage)
    )


@register_expected(
    "cluster_id bigint, group_name string, step string, type string, level int, position bigint"
)
def group_steps(t):
    levels = {row[:2]: row[2] for row in dependency_levels(t)}
    for cluster_id, steps, edges in graphs(t):
        containers = {
            name for name, step in steps.items() if step.type in ("group", "stage")
        }
        for container in containers:
            members = [
                name
                for name in sorted(set(steps) - containers)
                if (name, container) in edges
            ]
            for position, name in enumerate(
                sorted(members, key=lambda name: nulls_last(levels[cluster_id, name])),
                1,
            ):
                yield cluster_id, container, name, steps[name].type, levels[
                    cluster_id, name
                ], position


def ordered_waves(t, cluster, nodes, sequential):
    def resolve_role_name(node, role):
        candidates = [
            other
            for other in nodes
            if role in held(other) and not other.pending_deletion
        ]
        candidates.sort(
            key=lambda n: (
                (
                    0
                    if role in items(n.primary_roles)
                    else 1 if n.status == "ready" else 2
                ),
                n.id,
            )
        )
        is_primary = (
            is_ha(cluster)
            and get(t.roles_of(cluster).get(role), "has_primary")
            and candidates[:1] == [node]
        )
        return f"primary-{role}" if is_primary else role

    version = get(t.by_id("releases").get(cluster.release_id), "version") or ""
    controller_batch_size = (
        6
        if is_ha(cluster) and not re.fullmatch(r"2014\.1|[^-]*-5\.0([.-].*)?", version)
        else 1
    )
    remaining, waves = (
        sorted(
            (node.id, resolve_role_name(node, role))
            for node in nodes
            for role in held(node)
        ),
        [],
    )
    for role, size in [
        ("primary-controller", 1),
        ("controller", controller_batch_size),
        (None, len(remaining) + 1),
    ]:
        units, size = [unit for unit in remaining if role in (unit[1], None)], (
            1 if sequential else size
        )
        waves += [units[start : start + size] for start in range(0, len(units), size)]
        remaining = [unit for unit in remaining if unit[1] != role]
    return [
        (cluster.id, *unit, 100 * wave_no)
        for wave_no, wave in enumerate(waves, 1)
        for unit in wave
    ]


@register_expected("cluster_id bigint, node_id bigint, role string, wave bigint")
def role_order_waves(t):
    for cluster in t.clusters:
        yield from ordered_waves(
            t,
            cluster,
            [node for node in t.nodes_of(cluster) if not node.pending_deletion],
            False,
        )


@register_expected(
    "cluster_id bigint, node_id bigint, role string, wave bigint, target_release_id bigint"
)
def upgrade_plan(t):
    for cluster in t.clusters:
        release, target = map(
            t.by_id("releases").get, (cluster.release_id, cluster.pending_release_id)
        )
        if release and target and can_upgrade(release, target):
            nodes = {
                node.id: node for node in t.nodes_of(cluster) if work_flags(node)[3]
            }
            if is_ha(cluster) and any(
                "controller" in held(node) for node in nodes.values()
            ):
                nodes |= {
                    node.id: node for node in holders(t, cluster.id, "controller")
                }
            yield from (
                (*row, target.id)
                for row in ordered_waves(t, cluster, nodes.values(), True)
            )
