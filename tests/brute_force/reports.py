import json
import re
from datetime import timedelta

from tests.brute_force.terms import (
    STATUSES,
    cidr,
    first,
    get,
    group,
    in_range,
    ip,
    is_plain_mac,
    items,
    filter_dicts,
    readable,
    register_expected,
    get_typed,
)

TIMEOUT = timedelta(seconds=180)
UNITS = {"kb": 2**10, "mb": 2**20, "gb": 2**30}


def candidates(t, report):
    for key, value in (
        ("ip", report.ip),
        ("power_ip", report.ip),
        ("mac", report.mac and report.mac.lower()),
    ):
        if matches := t.by("nodes", key).get(value):
            return key, matches
    return "new", []


def group_reports_by_node(t):
    return group(
        t.agent_reports, lambda report: get(first(candidates(t, report)[1]), "id")
    )


def group_reports_by_mac(t):
    return group(
        (report for report in t.agent_reports if report.mac),
        lambda report: report.mac.lower(),
    )


@register_expected(
    "seq bigint, valid boolean, reasons array<string>, cpu_total int, ram_bytes bigint, disk_count int"
)
def report_validation(t):
    for report in t.agent_reports:
        meta = readable(report.meta)
        rules = {
            "bad_mac": not is_plain_mac(report.mac),
            "bad_ip": ip(report.ip) is None,
            "bad_status": report.status not in (None, *STATUSES),
            "bad_meta": report.meta is not None and meta is None,
            "bad_interfaces": not isinstance(get(meta, "interfaces", []), list),
        }
        reasons = sorted(rule for rule, violated in rules.items() if violated)
        disks = get_typed(meta, "disks", list)
        hardware_totals = get_typed(meta, "cpu.total", int), get_typed(
            meta, "memory.total", int
        )
        yield report.seq, not reasons, reasons, *hardware_totals, (
            None if disks is None else len(items(disks))
        )


@register_expected(
    "seq bigint, node_id bigint, matched_by string, candidates bigint, mac_differs boolean"
)
def report_identity(t):
    for report in t.agent_reports:
        match_key, matches = candidates(t, report)
        mac_differs = bool(matches) and (
            report.mac is None or report.mac.lower() != matches[0].mac
        )
        yield report.seq, get(first(matches), "id"), match_key, len(
            matches
        ), mac_differs


@register_expected(
    "mac string, seq bigint, ts timestamp, ip string, status string, meta string, reports bigint"
)
def latest_report_per_machine(t):
    for mac, reports in group_reports_by_mac(t).items():
        yield mac, *(
            reports[-1][name] for name in ("seq", "ts", "ip", "status", "meta")
        ), len(reports)


@register_expected(
    "seq bigint, mac string, ts timestamp, change_no int, fingerprint string"
)
def changed_reports_stream(t):
    for mac, reports in group_reports_by_mac(t).items():
        previous_fingerprint, change_count = None, 0
        for report in reports:
            meta = readable(report.meta)
            fingerprint = json.dumps(
                [report.ip, report.status, report.meta if meta is None else meta],
                sort_keys=True,
            )
            if fingerprint != previous_fingerprint:
                previous_fingerprint = fingerprint
                change_count = change_count + 1
                yield report.seq, mac, report.ts, change_count, fingerprint


@register_expected(
    """node_id bigint, status string, power_ip string, last_seen timestamp, disk_bytes bigint, nic_count int,
    disks_changed boolean"""
)
def agent_report_ingest(t):
    reports = group_reports_by_node(t)
    for node in t.nodes:
        status = node.status
        power_ip = node.power_ip
        last_seen = node.last_seen
        initial_disk_bytes = disk_bytes = sum(
            disk.size or 0 for disk in items(get(node, "meta.disks"))
        )
        nic_count = len(items(get(node, "meta.interfaces")))
        for report in reports[node.id]:
            meta = readable(report.meta)
            if (report.meta is not None and meta is None) or report.status not in (
                None,
                *STATUSES,
            ):
                continue
            last_seen = max(last_seen, report.ts)
            if not in_range(
                ip(report.ip), cidr(get(t.admin_network(node.group_id), "cidr"))
            ):
                continue
            power_ip = report.ip
            if report.status and not (
                report.status == "discover" and status in ("provisioning", "error")
            ):
                status = report.status
            if disks := items(get_typed(meta, "disks", list)):
                disk_bytes = sum(get_typed(disk, "size", int) or 0 for disk in disks)
            nic_count = len(items(get_typed(meta, "interfaces", list))) or nic_count
        yield node.id, status, power_ip, last_seen, disk_bytes, nic_count, disk_bytes != initial_disk_bytes


@register_expected(
    """mac string, discovered_at timestamp, power_ip string, roster_id bigint, name string, ip string, node_type int,
    replaced_ids array<bigint>"""
)
def node_discovery(t):
    seen = set()
    for report in group_reports_by_node(t)[None]:
        interfaces = get_typed(readable(report.meta), "interfaces", list)
        if (
            not is_plain_mac(report.mac)
            or ip(report.ip) is None
            or interfaces is None
            or report.mac.lower() in seen
        ):
            continue
        seen.add(report.mac.lower())
        macs = {
            mac.lower()
            for mac in items(
                get_typed(nic, "mac", str) for nic in filter_dicts(interfaces)
            )
        }
        row = first(
            row
            for row in t.roster
            if row.sheet is None and row.mac is not None and row.mac.lower() in macs
        )
        node_fields = (
            (row.id, row.name, row.ip, row.use_type)
            if row
            else (None, f"node{report.ip.split('.')[3]}", report.ip, -1)
        )
        replaced_ids = [
            node.id
            for node in t.by("nodes", "ip").get(node_fields[2], [])
            if node.node_type == -1
        ]
        yield report.mac.lower(), report.ts, report.ip, *node_fields, replaced_ids


@register_expected("node_id bigint, changed_at timestamp, state string")
def node_liveness_stream(t):
    reports = group_reports_by_node(t)
    now = max((report.ts for report in t.agent_reports), default=None)
    for node in t.nodes:
        heartbeats = [
            node.last_seen,
            *sorted(
                {report.ts for report in reports[node.id] if report.ts > node.last_seen}
            ),
        ]
        online = node.online is not False
        for heartbeat, next_heartbeat in zip(heartbeats, [*heartbeats[1:], None]):
            if (
                online
                and node.status != "provisioning"
                and now
                and (next_heartbeat or now) > heartbeat + TIMEOUT
            ):
                online = False
                yield node.id, heartbeat + TIMEOUT, "offline"
            if not online and next_heartbeat:
                online = True
                yield node.id, next_heartbeat, "online"


@register_expected(
    """cluster_id bigint, nodes bigint, outages bigint, nodes_affected bigint, downtime_seconds double,
    availability double"""
)
def cluster_availability(t):
    changes = group(node_liveness_stream(t), lambda change: change[0])
    start, end = (
        (t.agent_reports[0].ts, t.agent_reports[-1].ts)
        if t.agent_reports
        else (None, None)
    )

    def get_outage_durations(node):
        times = (
            [node.last_seen] * (node.online is False)
            + [change[1] for change in changes[node.id]]
            + [end]
        )
        durations = (
            min(up_ts, end) - max(down_ts, start)
            for down_ts, up_ts in zip(times[::2], times[1::2])
            if end
        )
        return [
            duration.total_seconds() for duration in durations if duration > timedelta()
        ]

    for cluster_id, nodes in group(t.nodes, lambda node: node.cluster_id).items():
        durations = list(map(get_outage_durations, nodes))
        downtime = float(sum(map(sum, durations)))
        availability = (
            1 - downtime / len(nodes) / (end - start).total_seconds()
            if start != end
            else None
        )
        yield cluster_id, len(nodes), sum(map(len, durations)), sum(
            map(bool, durations)
        ), downtime, availability


@register_expected(
    """seq bigint, manufacturer string, serial string, nics array<struct<name:string,mac:string,speed:int>>,
    disks array<struct<name:string,size:bigint>>"""
)
def host_facts_normalize(t):
    def normalize_text(text):
        text = (text or "").strip(" \t\n\r\v\f")
        return None if text in ("", "Not Specified") else text

    def is_physical(nic):
        virtual = re.fullmatch(
            r".*([0-9]\.[0-9]+|vlan[0-9]+|[0-9]-.+)", nic.name or "", re.DOTALL
        )
        return (
            nic.name and nic.mac and (nic.type or "").startswith("eth") and not virtual
        )

    def is_disk(block):
        removable = block.removable == "1" and block.vendor not in (
            "Adaptec",
            "IBM",
            "ServeRA",
        )
        has_disk_major = block.major in (
            3,
            8,
            *range(65, 72),
            *range(104, 112),
            202,
            252,
            253,
        )
        return (
            has_disk_major and "virtual" not in (block.devpath or "") and not removable
        )

    def parse_speed(nic):
        return int(nic.speed) if re.fullmatch("[0-9]{1,9}", nic.speed or "") else None

    for report in t.agent_reports:
        if (facts := report.facts) is not None:
            nics = [
                (nic.name, nic.mac.lower(), parse_speed(nic))
                for nic in filter(is_physical, items(facts.nics))
            ]
            disks = [
                (
                    block.name and block.name.replace("!", "/"),
                    (block.sectors or 0) * (block.block_size or 512),
                )
                for block in filter(is_disk, items(facts.blocks))
            ]
            yield report.seq, normalize_text(facts.manufacturer), normalize_text(
                facts.serial
            ), nics, disks


@register_expected(
    "seq bigint, origin string, total_bytes bigint, modules int, slots int, max_bytes bigint"
)
def memory_inventory(t):
    def match_field(block, label, pattern):
        return first(
            items(
                re.match(rf"\s*{label}:\s+{pattern}", line, re.IGNORECASE | re.ASCII)
                for line in block
            )
        )

    def parse_bytes(block, label):
        match = match_field(block, label, r"(\d+)\s+(kB|MB|GB)")
        return match and int(match[1]) * UNITS[match[2].lower()]

    for report in t.agent_reports:
        if report.facts is None:
            continue
        blocks = [[]]
        for line in (report.facts.dmi or "").split("\n"):
            blocks = [*blocks[:-1], [*blocks[-1], line]] if line else [*blocks, []]
        memory_arrays = [block for block in blocks if "Physical Memory Array" in block]
        sizes = items(
            parse_bytes(b, "Size")
            for b in blocks
            if "Memory Device" in b and b not in memory_arrays
        )
        if sum(sizes) > 0:
            slots = sum(
                int(match[1])
                for match in items(
                    match_field(b, "Number Of Devices", r"(\d+)") for b in memory_arrays
                )
            )
            yield report.seq, "dmi", sum(sizes), len(sizes), slots, sum(
                parse_bytes(b, "Maximum Capacity") or 0 for b in memory_arrays
            )
        elif match := re.fullmatch(
            r"([0-9]+)(kB|MB|GB)", report.facts.mem_total or "", re.IGNORECASE
        ):
            yield report.seq, "os", int(match[1]) * UNITS[
                match[2].lower()
            ], None, None, None
        else:
            yield report.seq, "none", None, None, None, None
