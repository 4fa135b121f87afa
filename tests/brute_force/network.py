import functools
import itertools
from collections import Counter, defaultdict

from tests.brute_force.terms import (
    Record,
    cidr,
    normalize_mac,
    int_to_ip,
    coalesce,
    first,
    get,
    group,
    in_pool,
    in_range,
    ip,
    is_ha,
    is_untagged,
    items,
    nics,
    nulls_last,
    filter_dicts,
    readable,
    register_expected,
    get_typed,
    valid_range,
    valid_ranges,
)

BOND_MODES = "active-backup balance-slb lacp-balance-tcp balance-rr balance-xor broadcast 802.3ad balance-tlb balance-alb"


def mask(bounds):
    return int_to_ip(2**32 - (bounds[1] - bounds[0] + 1))


def leases(node, network):
    return items(
        ip(lease.ip) for lease in items(node.leases) if lease.network_id == network.id
    )


def group_networks(t, node, cluster):
    return t.by("networks", "group_id").get(
        coalesce(node.group_id, cluster.default_group_id), []
    )


def carried(t, interface):
    return [
        t.by_id("networks")[n]
        for n in set(items(interface.network_ids))
        if n in t.by_id("networks")
    ]


@register_expected(
    "kind string, id bigint, canonical string, lo bigint, hi bigint, size bigint, netmask string, reason string"
)
def address_normalize(t):
    def normalize_cidr(text):
        bounds = cidr(text)
        return bounds and (
            f"{int_to_ip(bounds[0])}/{text.split('/')[1]}",
            *bounds,
            bounds[1] - bounds[0] + 1,
            mask(bounds),
        )

    normalizers = [
        (
            "ip",
            t.nodes,
            lambda text: ip(text) is not None and (text, ip(text), ip(text), 1, None),
        ),
        ("cidr", t.networks, normalize_cidr),
        (
            "mac",
            t.roster,
            lambda text: normalize_mac(text)
            and (normalize_mac(text), None, None, None, None),
        ),
    ]
    for kind, rows, normalize in normalizers:
        for row in rows:
            values = normalize(row[kind])
            yield kind, row.id, *(values or [None] * 5), (
                None if values else "invalid" if row[kind] else "missing"
            )


@register_expected(
    "network_id bigint, first_ip string, last_ip string, size bigint, gateway string"
)
def derived_pools(t):
    for network in t.networks:
        if not cidr(network.cidr) or network.notation not in ("cidr", "ip_ranges"):
            continue
        base, broadcast = cidr(network.cidr)
        if network.notation == "cidr":
            (lo, hi), gateway = (
                base + (2 if network.use_gateway else 1),
                broadcast - 1,
            ), base + 1
        else:
            (lo, hi), gateway = first(
                valid_ranges(network.ip_ranges), (1, 0)
            ), coalesce(ip(network.gateway), base + 1)
        pool = (
            (int_to_ip(lo), int_to_ip(hi), hi - lo + 1) if lo <= hi else (None, None, 0)
        )
        yield network.id, *pool, (
            int_to_ip(gateway) if network.use_gateway and base < broadcast else None
        )


def free_pool_ranges(network, used_ips=frozenset()):
    """Return the contiguous ranges of unused pool addresses, testing one address between adjacent boundaries."""
    ranges = [*valid_ranges(network.ip_ranges), *((addr, addr) for addr in used_ips)]
    free_ranges = []
    for lo, next_lo in itertools.pairwise(
        sorted({bound for lo, hi in ranges for bound in (lo, hi + 1)})
    ):
        if in_pool(lo, network) and lo not in used_ips:
            free_ranges.append(
                (
                    (
                        free_ranges.pop()[0]
                        if free_ranges and free_ranges[-1][1] == lo - 1
                        else lo
                    ),
                    next_lo - 1,
                )
            )
    return free_ranges


@functools.cache
def free_runs(t):
    network_leases = group(
        (lease for node in t.nodes for lease in items(node.leases)),
        lambda lease: lease.network_id,
    )
    used_ips = {
        n.id: [n.gateway, *items(n.vips), *(lease.ip for lease in network_leases[n.id])]
        for n in t.networks
    }
    return {
        network.id: free_pool_ranges(network, set(items(map(ip, used_ips[network.id]))))
        for network in t.networks
    }


@register_expected("network_id bigint, first_ip string, last_ip string, size bigint")
def free_address_ranges(t):
    return (
        (n, int_to_ip(lo), int_to_ip(hi), hi - lo + 1)
        for n, ranges in free_runs(t).items()
        for lo, hi in ranges
    )


def outcome(existing_ips, available_ips):
    if existing_ips:
        return int_to_ip(min(existing_ips)), "kept"
    new_ip = first(available_ips)
    return int_to_ip(new_ip), "exhausted" if new_ip is None else "new"


@register_expected("network_id bigint, cluster_id bigint, ip string, outcome string")
def vip_allocation(t):
    for cluster in filter(is_ha, t.clusters):
        active_nodes = [
            node for node in t.nodes_of(cluster) if not node.pending_deletion
        ]
        controller_group_ids = (
            n.group_id
            for field in ("roles", "pending_roles")
            for n in active_nodes
            if "controller" in items(n[field])
        )
        vip_group_id = coalesce(*controller_group_ids, cluster.default_group_id)
        for network in t.networks_of(cluster):
            if (
                network.assign_vip
                and vip_group_id is not None
                and network.group_id == vip_group_id
            ):
                existing_vips = [
                    ip(vip) for vip in items(network.vips) if in_pool(ip(vip), network)
                ]
                yield network.id, cluster.id, *outcome(
                    existing_vips, (lo for lo, _ in free_runs(t)[network.id])
                )


@register_expected("node_id bigint, network_id bigint, ip string, outcome string")
def address_allocation(t):
    vips = {row[0]: ip(row[2]) for row in vip_allocation(t)}

    def iter_free_ips(network_id):
        yield from (
            n
            for lo, hi in free_runs(t)[network_id]
            for n in range(lo, hi + 1)
            if n != vips.get(network_id)
        )

    available_ips = {network.id: iter_free_ips(network.id) for network in t.networks}
    for node, cluster in t.cluster_nodes:
        for network in group_networks(t, node, cluster):
            if network.name in ("management", "public", "storage"):
                existing_ips = [
                    addr for addr in leases(node, network) if in_pool(addr, network)
                ]
                yield node.id, network.id, *outcome(
                    existing_ips, available_ips[network.id]
                )
        if admin := t.admin_network(node.group_id):
            yield node.id, admin.id, *outcome(leases(node, admin), [ip(node.ip)])


@register_expected(
    "node_id bigint, group_id bigint, reason string, admin_network_id bigint"
)
def node_group_assignment(t):
    subnets = [
        network
        for network in t.by("networks", "name")["admin"]
        if network.group_id is not None
    ]
    for node, cluster in t.cluster_nodes:
        if node.group_id is not None:
            assignment = node.group_id, "kept"
        elif matching_subnet := first(
            network for network in subnets if in_range(ip(node.ip), cidr(network.cidr))
        ):
            assignment = matching_subnet.group_id, "subnet"
        else:
            assignment = cluster.default_group_id, "default"
        yield node.id, *assignment, get(t.admin_network(assignment[0]), "id")


@register_expected(
    "cluster_id bigint, ip string, dashboard_url string, identity_url string"
)
def cluster_endpoints(t):
    for cluster in t.clusters:
        if is_ha(cluster):
            public = [
                network
                for network in t.networks_of(cluster)
                if network.name == "public"
            ]
            candidates = [
                (n.id, ip(vip))
                for n in public
                for vip in items(n.vips)
                if in_pool(ip(vip), n)
            ]
        else:
            node = first(
                (
                    node
                    for node in t.nodes_of(cluster)
                    if "controller" in items(node.roles)
                ),
                Record(),
            )
            candidates = [
                (0, addr)
                for network in t.by("networks", "name")["public"]
                for addr in leases(node, network)
            ]
        address = int_to_ip(min(candidates)[1]) if candidates else None
        yield cluster.id, address, address and f"http://{address}/", address and f"http://{address}:5000/"


@register_expected(
    "cluster_id bigint, space_a string, space_b string, first_ip string, last_ip string"
)
def address_overlaps(t):
    for cluster in t.clusters:
        config = cluster.net_config or Record()
        networks = {
            f"network:{n.id}": n
            for n in items([*t.networks_of(cluster), t.admin_network(None)])
        }
        floating = {
            f"floating:{k}": valid_range(bounds)
            for k, bounds in enumerate(config.floating_ranges or [], 1)
        }
        public = [
            network for network in t.networks_of(cluster) if network.name == "public"
        ]
        ranges = {
            f"range:{n.id}:{k}": valid_range(bounds)
            for n in public
            for k, bounds in enumerate(n.ip_ranges or [], 1)
        }
        spaces = (
            {label: cidr(n.cidr) for label, n in networks.items()} | floating | ranges
        )
        spaces |= {
            "fixed": cidr(config.fixed_cidr),
            "internal": cidr(config.internal_cidr),
        }
        pairs = list(itertools.combinations(networks, 2))
        if cluster.net_provider == "neutron":
            pairs += itertools.product(["internal"], floating)
        else:
            pairs += itertools.product(["fixed"], networks)
            pairs += itertools.product(
                floating, [label for label, n in networks.items() if n.name != "public"]
            )
            pairs += itertools.combinations(floating | ranges, 2)
        for a, b in map(sorted, pairs):
            if spaces[a] and spaces[b]:
                lo = max(spaces[a][0], spaces[b][0])
                hi = min(spaces[a][1], spaces[b][1])
                if lo <= hi:
                    yield cluster.id, a, b, int_to_ip(lo), int_to_ip(hi)


@register_expected("cluster_id bigint, rule string, network_id bigint, other_id bigint")
def vlan_conflicts(t):
    for cluster in t.clusters:
        config = cluster.net_config or Record()
        tagged = [
            network
            for network in t.networks_of(cluster)
            if network.vlan_start is not None
        ]
        for a, b in itertools.combinations(tagged, 2):
            if a.group_id is not None and (a.group_id, a.vlan_start) == (
                b.group_id,
                b.vlan_start,
            ):
                yield cluster.id, "same_tag", a.id, b.id
        if cluster.net_provider == "nova_network":
            yield from (
                (cluster.id, "tag_out_of_range", n.id, None)
                for n in tagged
                if not 2 <= n.vlan_start <= 4094
            )
            if None not in (config.fixed_vlan_start, config.fixed_amount):
                lo, hi = (
                    config.fixed_vlan_start,
                    config.fixed_vlan_start + config.fixed_amount - 1,
                )
                yield from (
                    (cluster.id, "tag_in_fixed_range", n.id, None)
                    for n in tagged
                    if lo <= n.vlan_start <= hi
                )
                if lo < 2 or hi > 4094:
                    yield cluster.id, "fixed_out_of_range", None, None
        elif (kind := config.segmentation_type) in ("vlan", "gre"):
            lo, hi = config[f"{kind}_lo"], config[f"{kind}_hi"]
            if None in (lo, hi):
                continue
            if kind == "vlan":
                yield from (
                    (cluster.id, "tag_in_private_range", n.id, None)
                    for n in tagged
                    if lo <= n.vlan_start <= hi
                )
            if lo > hi or lo < 2 or hi > (4094 if kind == "vlan" else 65535):
                yield cluster.id, "bad_segment_range", None, None


@register_expected("cluster_id bigint, rule string, network_id bigint")
def address_audit(t):
    for cluster in t.clusters:
        config = cluster.net_config or Record()
        for network in t.networks_of(cluster):
            subnet, gateway, ranges = (
                cidr(network.cidr) or (),
                ip(network.gateway),
                valid_ranges(network.ip_ranges),
            )
            floating = (
                valid_ranges(config.floating_ranges) if network.name == "public" else []
            )
            reserved = (cidr("224.0.0.0/3"), cidr("127.0.0.0/8"))
            rules = {
                "bad_cidr": network.cidr is not None and not subnet,
                "bad_gateway": network.gateway is not None and gateway is None,
                "bad_range": len(ranges) < len(items(network.ip_ranges)),
                "reserved_cidr": subnet
                and any(
                    all(in_range(bound, block) for bound in subnet)
                    for block in reserved
                ),
                "gateway_on_edge": gateway in subnet,
                "gateway_outside": subnet
                and gateway is not None
                and not in_range(gateway, subnet),
                "gateway_in_pool": in_pool(gateway, network),
                "range_on_edge": any(in_pool(bound, network) for bound in subnet),
                "range_outside": subnet
                and any(
                    not in_range(bound, subnet) for bounds in ranges for bound in bounds
                ),
                "floating_on_edge": any(
                    in_range(bound, ip_range)
                    for bound in subnet
                    for ip_range in floating
                ),
            }
            yield from (
                (cluster.id, rule, network.id)
                for rule, violated in rules.items()
                if violated
            )
        internal = cidr(config.internal_cidr)
        gateway = ip(config.internal_gateway)
        fixed = cidr(config.fixed_cidr)
        if cluster.net_provider == "neutron":
            if (
                internal
                and gateway is not None
                and not internal[0] < gateway < internal[1]
            ):
                yield cluster.id, "internal_gateway_misplaced", None
        elif config.net_manager == "VlanManager" and fixed:
            if (config.fixed_size or 0) * (config.fixed_amount or 0) > fixed[1] - fixed[
                0
            ] + 1:
                yield cluster.id, "fixed_too_large", None
        if any(ip(server) is None for server in items(config.dns_nameservers)):
            yield cluster.id, "bad_nameserver", None


@register_expected("node_id bigint, rule string, subject_id bigint, cluster_id bigint")
def interface_audit(t):
    for node, cluster in t.cluster_nodes:
        expected = {
            network.id
            for network in items(
                [t.admin_network(node.group_id), *group_networks(t, node, cluster)]
            )
        }
        assigned = Counter(
            n
            for interface in items(node.interfaces)
            for n in set(items(interface.network_ids))
        )
        findings = [("assigned_twice", n) for n in assigned if assigned[n] > 1]
        findings += [("unknown_network", n) for n in set(assigned) - expected] + [
            ("unassigned", n) for n in expected - set(assigned)
        ]
        bond_ids = {bond.id for bond in nics(node, "bond")}
        for i in items(node.interfaces):
            speeds = [
                member.current_speed
                for member in items(node.interfaces)
                if member.bond_id == i.id
            ]
            rules = {
                "two_untagged": sum(map(is_untagged, carried(t, i))) > 1,
                "bad_mtu": i.mtu is not None and not 42 <= i.mtu <= 65536,
                "unknown_bond": i.bond_id is not None and i.bond_id not in bond_ids,
                "busy_member": i.bond_id in bond_ids and items(i.network_ids),
                "few_members": i.id in bond_ids and len(speeds) < 2,
                "bond_speeds": i.id in bond_ids
                and (len(set(speeds)) != 1 or None in speeds),
                "bad_mode": i.id in bond_ids and i.bond_mode not in BOND_MODES.split(),
            }
            findings += [(rule, i.id) for rule, violated in rules.items() if violated]
        yield from ((node.id, *finding, cluster.id) for finding in findings)


@register_expected(
    """cluster_id bigint, overlaps bigint, vlan_findings bigint, address_findings bigint, interface_findings bigint,
    warnings bigint, status string"""
)
def network_plan_check(t):
    counters = [
        Counter(row[0] for row in check(t))
        for check in (address_overlaps, vlan_conflicts, address_audit)
    ]
    for is_warning in (False, True):
        counters.append(
            Counter(
                row[3]
                for row in interface_audit(t)
                if (row[1] == "bond_speeds") == is_warning
            )
        )
    for cluster in t.clusters:
        counts = [counter[cluster.id] for counter in counters]
        yield cluster.id, *counts, "error" if any(counts[:4]) else "ready"


@register_expected(
    "node_id bigint, network_id bigint, interface_id bigint, iface string, leftover boolean"
)
def default_nic_mapping(t):
    for node, cluster in t.cluster_nodes:
        if not (ports := nics(node)):
            continue
        non_admin = [
            network
            for network in group_networks(t, node, cluster)
            if network.name != "admin"
        ]
        unassigned = sorted(
            items([t.admin_network(node.group_id), *non_admin]),
            key=lambda n: (nulls_last(n.map_priority), n.id),
        )
        admin_port = first((port for port in ports if port.mac == node.mac), ports[0])
        for port in ports:
            assigned = []
            for network in unassigned:
                if network.name == "admin" and port is not admin_port:
                    continue
                if network.dedicated_nic:
                    if not assigned:
                        assigned.append(network)
                        break
                elif not (is_untagged(network) and any(map(is_untagged, assigned))):
                    assigned.append(network)
            unassigned = [network for network in unassigned if network not in assigned]
            yield from (
                (node.id, network.id, port.id, port.name, False) for network in assigned
            )
        yield from (
            (node.id, network.id, ports[0].id, ports[0].name, True)
            for network in unassigned
        )


@register_expected(
    "node_id bigint, interface_id bigint, iface string, reason string, physical_id bigint, physical_mac string"
)
def admin_interfaces(t):
    shared_subnet = cidr(get(t.admin_network(None), "cidr"))
    for node in t.nodes:
        ports = nics(node) + nics(node, "bond")
        candidates = [
            (port, "assigned")
            for port in ports
            if any(network.name == "admin" for network in carried(t, port))
        ]
        candidates += [
            (port, "subnet")
            for port in nics(node)
            if in_range(ip(port.ip), shared_subnet)
        ]
        for selected, reason in (candidates + [(port, "first") for port in ports])[:1]:
            members = (
                [selected]
                if selected.type == "ether"
                else [port for port in ports if port.bond_id == selected.id]
            )
            physical = first(
                [port for port in members if port.pxe or port.mac == node.mac]
                + members[-1:],
                Record(),
            )
            yield node.id, selected.id, selected.name, reason, physical.id, physical.mac


@register_expected(
    """node_id bigint, network_id bigint, interface_id bigint, dev string, network string, vlan int, address string,
    netmask string, broadcast string, gateway string"""
)
def node_networks(t):
    admin_ports = {row[0]: row[1:3] for row in admin_interfaces(t)}
    for node, cluster in t.cluster_nodes:
        assignments = [
            (n, (i.id, i.name))
            for i in items(node.interfaces)
            for n in carried(t, i)
            if n.name != "admin"
        ]
        assignments += [
            (admin, admin_ports.get(node.id, (None, None)))
            for admin in items([t.admin_network(node.group_id)])
        ]
        for network, port in assignments:
            subnet = cidr(network.cidr)
            leased_ips = leases(node, network)
            address = (
                f"{int_to_ip(min(leased_ips))}/{network.cidr.split('/')[1]}"
                if subnet and leased_ips
                else None
            )
            details = (
                subnet and mask(subnet),
                subnet and int_to_ip(subnet[1]),
                network.gateway,
            )
            vlan = (
                get(cluster, "net_config.fixed_vlan_start")
                if network.name == "fixed"
                else network.vlan_start
            )
            subnet_fields = (
                details if address or network.name == "admin" else [None] * 3
            )
            yield node.id, network.id, *port, network.name, vlan, address, *subnet_fields


@register_expected("node_id bigint, network string, cidrs array<string>")
def remote_networks(t):
    for node, cluster in t.cluster_nodes:
        assigned = [
            network
            for i in items(node.interfaces)
            for network in carried(t, i)
            if network.name != "admin"
        ]
        shared = (
            [t.admin_network(None)]
            if node.group_id is None or node.group_id != cluster.default_group_id
            else []
        )
        scopes = [*assigned, t.admin_network(node.group_id)], [
            *t.networks_of(cluster),
            *shared,
        ]
        node_cidrs, cluster_cidrs = (
            {(n.name, n.cidr) for n in items(scope) if n.cidr} for scope in scopes
        )
        for name, pairs in group(
            sorted(node_cidrs ^ cluster_cidrs), lambda pair: pair[0]
        ).items():
            yield node.id, name, [cidr_str for _, cidr_str in pairs]


@register_expected(
    "interface_id bigint, node_id bigint, cluster_id bigint, iface string, type string"
)
def interfaces_on_network(t):
    for node, cluster in t.cluster_nodes:
        for interface in items(node.interfaces):
            if any(network.name == "management" for network in carried(t, interface)):
                yield interface.id, node.id, cluster.id, interface.name, interface.type


@register_expected(
    "interface_id bigint, node_id bigint, iface string, vlans array<int>"
)
def expected_vlans(t):
    def get_vlan_tags(network, config):
        if network.group_id is None:
            return []
        if network.name == "private":
            return None not in (config.vlan_lo, config.vlan_hi) and range(
                config.vlan_lo, config.vlan_hi + 1
            )
        if network.name == "fixed":
            start = config.fixed_vlan_start
            return start is not None and range(
                start, start + (config.fixed_amount or 0)
            )
        return items([network.vlan_start])

    for node, cluster in t.cluster_nodes:
        bonds = {bond.id: bond for bond in nics(node, "bond")}
        for nic in nics(node):
            networks = carried(t, bonds.get(nic.bond_id, nic))
            if vlans := {
                tag
                for n in networks
                for tag in get_vlan_tags(n, cluster.net_config or Record()) or [0]
            }:
                yield nic.id, node.id, nic.name, sorted(vlans)


def probe_responses(t, task_name):
    responses = [
        m
        for m in t.task_messages
        if m.method == f"{task_name}_resp" and readable(m.payload) is not None
    ]
    latest = {
        (message.task_id, message.node_id): readable(message.payload)
        for message in responses
    }
    for task in t.tasks:
        if task.name == task_name and task.status != "running":
            yield from (
                (task, node_id, latest.get((task.id, node_id)))
                for node_id in set(items(task.node_ids))
            )


def get_int_set(value, key):
    return {item for item in get_typed(value, key, list) or [] if type(item) is int}


@register_expected(
    """task_id bigint, node_id bigint, interface_id bigint, problem string, iface string, mac string,
    missing_vlans array<int>"""
)
def network_verification(t):
    expected = group(expected_vlans(t), lambda row: row[1])
    macs = {nic.id: nic.mac for node in t.nodes for nic in nics(node)}
    for task, node_id, response in probe_responses(t, "verify_networks"):
        if response is None:
            yield task.id, node_id, None, "silent", None, None, None
            continue
        for interface_id, _, name, vlans in expected[node_id]:
            port = first(
                port
                for port in filter_dicts(response.get("networks"))
                if port.get("iface") == name
            )
            if missing := sorted(set(vlans) - get_int_set(port, "vlans")):
                yield task.id, node_id, interface_id, "missing", name, macs[
                    interface_id
                ], missing


@register_expected(
    "task_id bigint, node_id bigint, silent boolean, not_heard array<bigint>"
)
def unreachable_peers(t):
    for task, node_id, response in probe_responses(t, "multicast_verification"):
        if response is None:
            yield task.id, node_id, True, None
        elif unreachable_ids := set(items(task.node_ids)) - get_int_set(
            response, "heard"
        ):
            yield task.id, node_id, False, sorted(unreachable_ids)


@register_expected(
    """node_id bigint, iface string, server_ip string, server_mac string, node_name string, sightings bigint,
    last_seen timestamp"""
)
def rogue_dhcp(t):
    detections = defaultdict(dict)
    for message in t.task_messages:
        node = t.by_id("nodes").get(message.node_id)
        payload = readable(message.payload)
        if (
            node
            and message.method == "check_dhcp_resp"
            and get(payload, "status") == "ready"
        ):
            for offer in filter_dicts(payload.get("data")):
                iface, server_ip, mac = (
                    get_typed(offer, key, str) for key in ("iface", "server_ip", "mac")
                )
                if normalize_mac(mac) not in (None, "02:ff:00:00:0a:01"):
                    detections[
                        node.id, iface, server_ip, normalize_mac(mac), node.name
                    ][message.seq] = message.ts
    return (
        (*key, len(timestamps), max(timestamps.values()))
        for key, timestamps in detections.items()
    )


@register_expected(
    "node_id bigint, action string, interface_id bigint, name string, mac string, ip string, current_speed int"
)
def interface_reconcile(t):
    def get_fields(nic):
        return nic.name, nic.mac, nic.ip, nic.current_speed

    for node in t.nodes:
        reported = [
            Record(nic, mac=nic.mac.lower())
            for nic in items(get(node, "meta.interfaces"))
            if nic.name and nic.mac
        ]
        unmatched, subnet = sorted(nics(node), key=lambda nic: nic.id), cidr(
            get(t.admin_network(node.group_id), "cidr")
        )
        reachable = any(
            nic.mac == node.mac or in_range(ip(nic.ip), subnet) for nic in reported
        )
        if not reachable or {
            nic.name for nic in unmatched if items(nic.network_ids)
        } - {nic.name for nic in reported}:
            yield node.id, "skip", *[None] * 5
            continue
        for key in ("mac", "name"):
            for nic in reported:
                if not nic.partner and (
                    match := first(
                        stored for stored in unmatched if stored[key] == nic[key]
                    )
                ):
                    nic["partner"] = match
                    unmatched.remove(match)
        for nic in reported:
            action = (
                "insert"
                if not nic.partner
                else "keep" if get_fields(nic) == get_fields(nic.partner) else "update"
            )
            yield node.id, action, get(nic, "partner.id"), *get_fields(nic)
        yield from ((node.id, "delete", nic.id, *get_fields(nic)) for nic in unmatched)


@register_expected("node_id bigint, network_id bigint, ip string, violation string")
def mirrored_address_plan(t):
    networks = t.by_id("networks")
    admin_ips = {
        row[0]: row[2]
        for row in address_allocation(t)
        if networks[row[1]].name == "admin" and row[2]
    }
    mirrored = [
        (
            node_id,
            network_id,
            (
                int_to_ip(ip(address) // 256 * 256 + ip(admin_ips[node_id]) % 256)
                if node_id in admin_ips
                else None
            ),
        )
        for node_id, network_id, address, result in address_allocation(t)
        if result == "new" and networks[network_id].name != "admin"
    ]
    address_counts = Counter(row[1:] for row in mirrored)
    vips = {(row[0], row[2]) for row in vip_allocation(t)}
    for node_id, network_id, address in mirrored:
        rules = {
            "no_admin_address": address is None,
            "outside_pool": not in_pool(ip(address), networks[network_id]),
            "in_use": (network_id, address) in vips
            or not any(
                in_range(ip(address), free_range)
                for free_range in free_runs(t)[network_id]
            ),
            "collision": address_counts[network_id, address] > 1,
        }
        yield node_id, network_id, address, first(
            rule for rule, violated in rules.items() if violated
        )
