import hashlib
import re
from collections import Counter, defaultdict
from decimal import Decimal

from tests.brute_force.terms import (
    MISSING,
    canonical,
    first,
    get,
    group,
    held,
    is_plain_mac,
    items,
    natural,
    nics,
    nulls_last,
    format_one_decimal,
    readable,
    register_expected,
)

FEATURE_PATHS = {
    "libvirt_type": "common.libvirt_type.value",
    "debug_mode": "common.debug.value",
    "provision_method": "provision.method.value",
    "volumes_ceph": "storage.volumes_ceph.value",
    "osd_pool_size": "storage.osd_pool_size.value",
}
EXTRA_FEATURE_PATHS = {
    "use_cow_images": "common.use_cow_images.value",
    "syslog_transport": "syslog.syslog_transport.value",
    "volumes_lvm": "storage.volumes_lvm.value",
    "images_ceph": "storage.images_ceph.value",
}


def role_counts(t):
    return Counter(
        "+".join(sorted(set(items(node.roles))))
        for node in t.nodes
        if items(node.roles)
    )


def disk_sizes(node):
    return [disk.size or 0 for disk in items(get(node, "meta.disks"))]


def features(cluster, paths):
    values = {
        name: get(readable(cluster.editable_attrs), path, MISSING)
        for name, path in paths.items()
    }
    return {name: value for name, value in values.items() if value is not MISSING}


@register_expected("section string, label string, nodes bigint")
def capacity_report(t):
    allocated = sum(node.cluster_id is not None for node in t.nodes)
    yield from (
        ("cluster", cluster.name, len(t.nodes_of(cluster))) for cluster in t.clusters
    )
    yield "allocation", "allocated", allocated
    yield "allocation", "unallocated", len(t.nodes) - allocated
    yield "allocation", "total", len(t.nodes)
    yield from (("roles", *entry) for entry in role_counts(t).items())


@register_expected("line_no bigint, line string")
def capacity_csv_export(t):
    def format_csv_row(label, count):
        return (
            f"|{label.replace('|', '||')}|,{count}"
            if set(label) & set(",|\r\n")
            else f"{label},{count}"
        )

    allocated = sum(node.cluster_id is not None for node in t.nodes)
    lines = [
        "Environment Name,Node Count",
        *(
            format_csv_row(cluster.name, len(t.nodes_of(cluster)))
            for cluster in t.clusters
        ),
        format_csv_row("Total number allocated of nodes", allocated),
        format_csv_row("Total number of unallocated nodes", len(t.nodes) - allocated),
        "",
        "Node role(s),Number of nodes with this configuration",
        *(format_csv_row(*entry) for entry in sorted(role_counts(t).items())),
    ]
    checksum = hashlib.md5(
        "".join(f"{line}\r\n" for line in lines).encode()
    ).hexdigest()
    return enumerate([*lines, "", f"Checksum,{checksum}"], 1)


@register_expected(
    """scope string, cluster_id bigint, nodes bigint, cores bigint, threads bigint, ram_bytes decimal(38,0),
    disk_bytes decimal(38,0)"""
)
def resource_totals(t):
    def sum_resources(nodes):
        paths = ("meta.cpu.real", "meta.cpu.total", "meta.memory.total")
        return (
            len(nodes),
            *(sum(get(n, p) or 0 for n in nodes) for p in paths),
            sum(sum(disk_sizes(n)) for n in nodes),
        )

    yield from (
        ("cluster", cluster.id, *sum_resources(t.nodes_of(cluster)))
        for cluster in t.clusters
    )
    yield "unallocated", None, *sum_resources(
        [node for node in t.nodes if node.cluster_id is None]
    )
    yield "fleet", None, *sum_resources(t.nodes)


@register_expected(
    """cluster_id bigint, mode string, status string, net_provider string, release_version string, release_os string,
    nodes_num bigint, offline_num bigint, nics_num bigint, bonds_num bigint,
    node_groups array<struct<id:bigint,nodes:bigint>>, features string"""
)
def installation_report(t):
    for cluster in t.clusters:
        nodes, release = t.nodes_of(cluster), t.by_id("releases").get(
            cluster.release_id
        )
        yield (
            *(cluster.id, cluster.mode, cluster.status, cluster.net_provider),
            *(get(release, "version"), get(release, "operating_system")),
            len(nodes),
            sum(node.online is False for node in nodes),
            *(
                sum(len(nics(node, nic_type)) for node in nodes)
                for nic_type in ("ether", "bond")
            ),
            sorted(Counter(items(node.group_id for node in nodes)).items()),
            canonical(features(cluster, FEATURE_PATHS)),
        )


@register_expected(
    "release_id bigint, feature string, value_json string, clusters bigint, nodes bigint"
)
def feature_usage(t):
    node_counts = defaultdict(list)
    for cluster in t.clusters:
        for name, value in features(
            cluster, FEATURE_PATHS | EXTRA_FEATURE_PATHS
        ).items():
            node_counts[cluster.release_id, name, canonical(value)].append(
                len(t.nodes_of(cluster))
            )
    return ((*key, len(counts), sum(counts)) for key, counts in node_counts.items())


@register_expected(
    "node_id bigint, page_no bigint, row_no int, name string, cluster_id bigint, interface_ids array<bigint>"
)
def node_listing_page(t):
    active_nodes = [node for node in t.nodes if node.status == "ready" and node.online]
    matches = [
        node
        for node in active_nodes
        if node.error_type is not None or node.node_type not in (None, -1)
    ]
    matches.sort(key=lambda node: nulls_last(node.name))
    matches.sort(key=lambda node: nulls_last(node.cluster_id), reverse=True)
    for n, node in enumerate(matches):
        yield node.id, n // 25 + 1, n % 25 + 1, node.name, node.cluster_id, sorted(
            i.id for i in items(node.interfaces)
        )


@register_expected("node_id bigint, row_no bigint, name string, mac string")
def node_search(t):
    matches = [
        node for node in t.nodes if "1 02:" in f"{node.name or ''} {node.mac}".lower()
    ]
    matches.sort(key=lambda node: natural((node.name or "").lower()))
    return (
        (node.id, row_no, node.name, node.mac) for row_no, node in enumerate(matches, 1)
    )


def get_error_type(node):
    return node.error_type if node.status == "error" else None


def work_flags(node):
    is_retained = not node.pending_deletion
    return (
        not is_retained or get_error_type(node) == "deletion",
        bool(node.pending_addition)
        or (is_retained and get_error_type(node) == "provision"),
        is_retained
        and (
            node.status in ("error", "provisioned") or bool(items(node.pending_roles))
        ),
        node.status in ("ready", "provisioned") or get_error_type(node) == "deploy",
        node.status == "ready",
    )


@register_expected(
    """node_id bigint, needs_delete boolean, needs_provision boolean, needs_redeploy boolean, can_upgrade boolean,
    can_start_stop boolean"""
)
def node_work_flags(t):
    return ((node.id, *work_flags(node)) for node in t.nodes)


@register_expected("""node_id bigint, cluster_name string, roles array<string>,
    nics array<struct<name:string,mac:string,networks:array<string>>>,
    bonds array<struct<name:string,mode:string,members:array<string>,networks:array<string>>>,
    addresses array<struct<network:string,ip:string>>""")
def node_details(t):
    networks = t.by_id("networks")

    def get_network_names(interface):
        return [
            networks[n].name
            for n in sorted(set(items(interface.network_ids)))
            if n in networks
        ]

    for node in t.nodes:
        members = group(items(node.interfaces), lambda interface: interface.bond_id)
        leases = {
            (lease.network_id, lease.ip)
            for lease in items(node.leases)
            if lease.network_id in networks
        }
        yield (
            node.id,
            get(t.by_id("clusters").get(node.cluster_id), "name"),
            sorted(
                f"primary-{role}" if role in items(node.primary_roles) else role
                for role in held(node)
            ),
            [(nic.name, nic.mac, get_network_names(nic)) for nic in nics(node)],
            [
                (
                    b.name,
                    b.bond_mode,
                    sorted(i.name for i in members[b.id]),
                    get_network_names(b),
                )
                for b in nics(node, "bond")
            ],
            [
                (networks[n].name, ip)
                for n, ip in sorted(
                    leases, key=lambda lease: (lease[0], nulls_last(lease[1]))
                )
            ],
        )


@register_expected(
    "cluster_id bigint, is_locked boolean, has_bonds boolean, has_changes boolean"
)
def cluster_flags(t):
    for cluster in t.clusters:
        nodes = t.nodes_of(cluster)
        yield (
            cluster.id,
            cluster.status not in ("new", "stopped")
            or any(node.status == "ready" for node in nodes),
            any(nics(node, "bond") for node in nodes),
            any(
                node.pending_addition
                or node.pending_deletion
                or items(node.pending_roles)
                for node in nodes
            ),
        )


@register_expected("cluster_id bigint, role string, nodes bigint, ips array<string>")
def role_directory(t):
    addresses = defaultdict(list)
    for node, cluster in t.cluster_nodes:
        for role in set(items(node.roles)):
            addresses[cluster.id, role].append(node.ip)
    return ((*key, len(ips), items(ips)) for key, ips in addresses.items())


def macs(node):
    return {mac.lower() for mac in [node.mac, *(nic.mac for nic in nics(node))] if mac}


def roster_values(row):
    values = {
        "name": row.name,
        "ip": row.ip,
        "mp_ip": row.mp_ip,
        "mac": (row.mac or "").lower(),
    }
    return [(field, value) for field, value in values.items() if value]


@register_expected(
    "table_name string, field string, value string, holders bigint, ids array<bigint>"
)
def key_conflicts(t):
    ids_by_key = defaultdict(list)
    for node in t.nodes:
        for field, value in [
            ("name", node.name),
            ("ip", node.ip),
            *(("mac", mac) for mac in macs(node)),
        ]:
            ids_by_key["nodes", field, value].append(node.id)
    for row in t.roster:
        for field, value in roster_values(row):
            ids_by_key["roster", field, value].append(row.id)
    return (
        (*key, len(ids), ids)
        for key, ids in ids_by_key.items()
        if key[2] and len(ids) > 1
    )


@register_expected("node_id bigint, machine_id bigint, group_size bigint")
def duplicate_machine_groups(t):
    groups, node_id_by_key = {}, {}
    for node in t.nodes:
        serial = get(node, "meta.system.serial")
        match_keys = macs(node) | (
            {("serial", serial)} if serial not in (None, "", "Not Specified") else set()
        )
        merged_group = {node.id}.union(
            *(
                groups[node_id_by_key[key]]
                for key in match_keys
                if key in node_id_by_key
            )
        )
        groups.update(dict.fromkeys(merged_group, merged_group))
        node_id_by_key.update(dict.fromkeys(match_keys, node.id))
    return (
        (node_id, min(members), len(members)) for node_id, members in groups.items()
    )


@register_expected(
    "node_id bigint, cpu_label string, ram_label string, disk_label string, link_label string"
)
def hardware_labels(t):
    for node in t.nodes:
        cpus, ram, disks = (
            get(node.meta, path) for path in ("cpu.total", "memory.total", "disks")
        )
        speeds = items(nic.current_speed for nic in items(get(node, "meta.interfaces")))
        gigabytes = sum(disk_sizes(node)) // 10**9
        terabytes = f"{Decimal(gigabytes) / 1000:.3f}".rstrip("0")
        capacity = (
            f"{gigabytes}.0 GB"
            if gigabytes <= 100
            else f"{terabytes}{'0' * terabytes.endswith('.')} TB"
        )
        yield (
            node.id,
            f"{'unknown' if cpus is None else cpus} CPUs",
            (
                "unknown RAM"
                if ram is None
                else f"{format_one_decimal(ram, 2**30)} GB RAM"
            ),
            (
                "unknown HDD"
                if disks is None or any(disk.size is None for disk in items(disks))
                else f"{capacity} HDD"
            ),
            f"{format_one_decimal(max(speeds), 1000)} Gbps" if speeds else None,
        )


@register_expected(
    "cluster_id bigint, grouped_by string, label string, nodes bigint, mixed_disks boolean, mixed_nics boolean"
)
def node_grouping(t):
    def format_size(size, threshold):
        exponent = first((n for n in range(4) if size < threshold * 1024**n), 4)
        return f"{format_one_decimal(size, 1024**exponent)} {['B', 'KB', 'MB', 'GB', 'TB'][exponent]}"

    groups = defaultdict(list)
    for node, cluster in t.cluster_nodes:
        hardware = f"{format_size(sum(disk_sizes(node)), 256)} / {format_size(get(node, 'meta.memory.total') or 0, 1024)}"
        keys = [("hardware", hardware), ("both", f"{'+'.join(held(node))}; {hardware}")]
        for key in keys + [("role", role) for role in held(node)]:
            groups[cluster.id, *key].append(
                (
                    tuple(sorted(disk_sizes(node))),
                    len(items(get(node, "meta.interfaces"))),
                )
            )
    return (
        (*key, len(specs), *(len(set(values)) > 1 for values in zip(*specs)))
        for key, specs in groups.items()
    )


@register_expected(
    "cluster_id bigint, kind string, rating bigint, components bigint, nodes bigint"
)
def component_counts(t):
    component_specs = [
        ("memory", "memory.devices", "size"),
        ("cpu", "cpu.spec", "frequency"),
        ("nic", "interfaces", "current_speed"),
    ]
    node_ids_by_key = defaultdict(list)
    for node in t.nodes:
        for kind, path, rating_field in component_specs:
            for component in items(get(node.meta, path)):
                node_ids_by_key[node.cluster_id, kind, component[rating_field]].append(
                    node.id
                )
    return ((*key, len(ids), len(set(ids))) for key, ids in node_ids_by_key.items())


@register_expected("id bigint, mac string, reasons array<string>, accepted boolean")
def roster_import(t):
    def is_valid_ipv4(text):
        octets = (text or "").split(".")
        return len(octets) == 4 and all(
            re.fullmatch("[0-9]{1,3}", octet) and int(octet) < 256 for octet in octets
        )

    value_counts = Counter(value for row in t.roster for value in roster_values(row))
    for row in t.roster:
        violations = {
            "bad_name": not row.name
            or set(row.name) & set(" \t\n\r\v\f~#^$@%&!、\\/*"),
            "bad_ip": not is_valid_ipv4(row.ip),
            "bad_mp_ip": not is_valid_ipv4(row.mp_ip),
            "bad_mac": not is_plain_mac(row.mac),
            **{
                f"repeated_{field}": value_counts[field, value] > 1
                for field, value in roster_values(row)
            },
        }
        reasons = sorted(name for name, applies in violations.items() if applies)
        if row.sheet is not None:
            yield row.id, (row.mac or "").lower() or None, reasons, not reasons


@register_expected(
    """id bigint, name string, ip string, mp_ip string, cabinet string, room string, power_status int, mac string,
    use_type int, node_id bigint, node_status string"""
)
def roster_export(t):
    for row in t.roster:
        node = first(t.by("nodes", "ip")[row.ip]) if row.ip else None
        if row.sheet is None:
            values = [
                None if value == "" else value
                for name, value in row.items()
                if name != "sheet"
            ]
            yield *values, get(node, "id"), get(node, "status")
