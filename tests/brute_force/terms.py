"""Fleet domain definitions and shared helpers for the pure-Python reference implementations."""

import functools
import ipaddress
import json
import re
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq

STATUSES = (
    "ready",
    "discover",
    "provisioning",
    "provisioned",
    "deploying",
    "error",
    "removing",
)
EXPECTED = {}


def register_expected(schema_ddl):
    """Register a function and its output schema as the reference implementation of the job with the same name."""

    def register(function):
        cached = functools.cache(lambda tables: list(function(tables)))
        EXPECTED[function.__name__] = (schema_ddl, cached)
        return cached

    return register


class Record(dict):
    __getattr__ = dict.get


def _to_records(value):
    if isinstance(value, dict):
        return Record({key: _to_records(item) for key, item in value.items()})
    return [_to_records(item) for item in value] if isinstance(value, list) else value


class Tables:
    """Lazily load tables as record lists, with events deduplicated and sorted. ``by_id`` indexes a table by ID."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        rows = _to_records(pq.read_table(f"{self.folder}/{name}.parquet").to_pylist())
        if name in ("task_messages", "agent_reports", "api_requests"):
            rows = sorted(
                {row.seq: row for row in rows}.values(),
                key=lambda row: (row.ts, row.seq),
            )
        elif name != "log_lines":
            rows.sort(key=lambda row: (row.id or 0, row.seq or 0, row.step_no or 0))
        setattr(self, name, rows)
        return rows

    @functools.cache
    def by_id(self, name):
        return {row.id: row for row in getattr(self, name)}

    @functools.cache
    def by(self, name, field):
        groups = group(getattr(self, name), lambda row: row[field])
        groups.pop(None, None)
        return groups

    @functools.cached_property
    def cluster_nodes(self):
        clusters = self.by_id("clusters")
        return [
            (node, clusters[node.cluster_id])
            for node in self.nodes
            if node.cluster_id in clusters
        ]

    def nodes_of(self, cluster):
        return self.by("nodes", "cluster_id")[cluster.id]

    def networks_of(self, cluster):
        return self.by("networks", "cluster_id")[cluster.id]

    def roles_of(self, cluster):
        return {
            role.name: role
            for role in items(
                get(self.by_id("releases").get(cluster.release_id), "roles")
            )
        }

    @functools.cache
    def admin_network(self, group_id):
        networks = self.by("networks", "name")["admin"]
        return first(n for n in networks if n.group_id == group_id) or first(
            n for n in networks if n.group_id is None
        )

    def requests(self, methods, route):
        """Yield (request, ID from the URL, parsed body) for each successful matching request, in event order."""
        for request in self.api_requests:
            match = request.method in methods.split() and re.fullmatch(
                route.replace("ID", "([0-9]+)"), request.url
            )
            if match and (request.status or "").startswith("20"):
                yield request, int(match[1]) if "ID" in route else None, parse_json(
                    request.body
                )


load_tables = functools.cache(Tables)


def group(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def first(values, default=None):
    return next(iter(values), default)


def coalesce(*values):
    return first(value for value in values if value is not None)


def items(values):
    return [value for value in values or [] if value is not None]


def nulls_last(value):
    return (value is None, value if value is not None else 0)


def nulls_first(value):
    return (value is not None, value if value is not None else 0)


def get(value, path, default=None):
    for key in path.split("."):
        if not isinstance(value, dict) or key not in value:
            return default
        value = value[key]
    return value


def get_typed(value, path, expected_type):
    field_value = get(value, path)
    return field_value if type(field_value) is expected_type else None


def filter_dicts(value):
    return (
        [item for item in value if isinstance(item, dict)]
        if isinstance(value, list)
        else []
    )


def held(node):
    return sorted(set(items(node.roles) + items(node.pending_roles)))


def is_ha(cluster):
    return cluster.mode in ("ha_full", "ha_compact")


def nics(node, interface_type="ether"):
    return sorted(
        (i for i in items(node.interfaces) if i.type == interface_type),
        key=lambda i: (i.name, i.id),
    )


class Spelled(float):
    """A float that preserves its original JSON text."""

    def __init__(self, text):
        self.text = text


def parse_json(text):
    try:
        return json.loads(text, parse_float=Spelled, parse_constant=int)
    except (TypeError, ValueError):
        return None


def readable(text):
    value = parse_json(text)
    return value if isinstance(value, dict) else None


def canonical(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{canonical(key)}:{canonical(value[key])}" for key in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return (
        value.text
        if isinstance(value, Spelled)
        else json.dumps(value, ensure_ascii=False)
    )


def merge(base, override):
    if not isinstance(base, dict) or not isinstance(override, dict):
        return override
    merged = dict(base)
    for key, value in override.items():
        merged[key] = merge(base[key], value) if key in base else value
    return merged


def leaves(document, path=""):
    for key, value in document.items():
        pointer = f"{path}/{key.replace('~', '~0').replace('/', '~1')}"
        if isinstance(value, dict) and value:
            yield from leaves(value, pointer)
        else:
            yield pointer, canonical(value)


MISSING = object()


def strict_equals(left, right):
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def holds(condition, settings):
    match = isinstance(condition, str) and re.fullmatch(
        r"(\S+) (==|!=) (.+)", condition
    )
    literal = match and parse_json(f"[{match[3]}]")
    if not literal or len(literal) != 1 or isinstance(literal[0], (list, dict)):
        return False
    value = get(settings, match[1], MISSING)
    return value is not MISSING and strict_equals(value, literal[0]) == (
        match[2] == "=="
    )


@functools.cache
def ip(text):
    try:
        return int(ipaddress.IPv4Address(text or ""))
    except ValueError:
        return None


def int_to_ip(ip_int):
    return None if ip_int is None else str(ipaddress.IPv4Address(ip_int))


@functools.cache
def cidr(text):
    address, _, prefix = (text or "").partition("/")
    if ip(address) is None or prefix not in map(str, range(1, 33)):
        return None
    network = ipaddress.IPv4Network(text, strict=False)
    return int(network.network_address), int(network.broadcast_address)


def in_range(number, ends):
    return number is not None and ends is not None and ends[0] <= number <= ends[1]


def valid_range(ends):
    lo = ip(get(ends, "first"))
    hi = ip(get(ends, "last"))
    return (lo, hi) if lo is not None and hi is not None and lo <= hi else None


def valid_ranges(ranges):
    return items(map(valid_range, items(ranges)))


def in_pool(ip_int, network):
    return any(in_range(ip_int, bounds) for bounds in valid_ranges(network.ip_ranges))


def is_untagged(network):
    return (
        network.vlan_start is None
        and not network.uses_vlan_range
        and network.name != "fixed"
    )


def is_plain_mac(text):
    return bool(re.fullmatch(r"[0-9a-fA-F]{2}(:[0-9a-fA-F]{2}){5}", text or ""))


def normalize_mac(text):
    for separator, count, widths in (
        (":", 6, (1, 2)),
        ("-", 6, (1, 2)),
        (".", 3, (4,)),
        (":", 1, (12,)),
    ):
        parts = (text or "").split(separator)
        if len(parts) == count and all(
            len(p) in widths and re.fullmatch("[0-9a-fA-F]+", p) for p in parts
        ):
            return bytes.fromhex("".join(part.zfill(2) for part in parts)).hex(":")
    return None


def natural(text, pattern=r"[0-9]+|[^0-9]+"):
    return [
        (0, int(token)) if token[0] in "0123456789" else (1, token)
        for token in re.findall(pattern, text)
    ]


def round_half_up(value):
    return (Fraction(value) + Fraction(1, 2)) // 1


def format_one_decimal(amount, unit):
    tenths = round_half_up(Fraction(amount * 10, unit))
    return f"{tenths // 10}.{tenths % 10}"
