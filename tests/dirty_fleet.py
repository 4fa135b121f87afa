"""Generate a small fleet dataset of mostly dirty data: nulls, empty or malformed values, duplicates and orphaned keys.

All names, addresses, tokens and corrupted texts here are synthetic test data.
"""

import itertools
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from fleetlens.sources.schemas import TABLE_SCHEMAS

START = datetime(2024, 3, 6, tzinfo=UTC)
ROLES = [
    "controller",
    "controller",
    "compute",
    "ceph-osd",
    "cinder",
    "Compute",
    "a+b",
    "",
    "*",
]
STATUSES = [
    "ready",
    "ready",
    "discover",
    "discover",
    "provisioning",
    "provisioned",
    "deploying",
    "error",
    "removing",
]
NAMES = [
    "n1",
    "N01",
    "n2x1",
    "n10x1",
    "É1",
    "",
    " pad ",
    'q"uo,te\\',
    "two\r\nlines",
    "cr\r",
    "a|b",
    "#1",
    "節点1",
    "1",
]
STEPS = [
    "prepare",
    "deploy",
    "Deploy",
    "install_a",
    "install_b",
    "g1",
    "g2",
    "g3",
    "g4",
    "sync",
    "",
]
TASK_NAMES = [
    *(
        "super",
        "deploy",
        "deploy",
        "deployment",
        "provision",
        "update",
        "stop_deployment",
        "reset_environment",
    ),
    *(
        "node_deletion",
        "check_before_deployment",
        "check_networks",
        "verify_networks",
        "verify_networks",
    ),
    *(
        "check_dhcp",
        "multicast_verification",
        "multicast_verification",
        "dump",
        "capacity_log",
    ),
]
CONDITIONS = [
    "common.debug.value == true",
    "common.debug.value != false",
    'storage.osd_pool_size.value == "2"',
    "storage.osd_pool_size.value == 2",
    "syslog.syslog_server.value == null",
    "missing.path != 1",
    "common.debug.value == true and mode == 1",
    "common != 1",
    "common.debug.value != []",
    "nonsense",
    "",
]


def write_table(
    folder, table_name: str, rows: list[dict], file_name: str | None = None
) -> None:
    """Write rows as a single-file Parquet table or as one file in the table's directory. Rows may omit columns."""
    path = Path(folder, f"{table_name}.parquet", file_name or "")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(DataType.fromDDL(TABLE_SCHEMAS[table_name]))
        ),
        path,
    )


def write_fleet(folder, **tables: list[dict]) -> str:
    """Write every fleet table, leaving those not provided empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(folder, table_name, tables.get(table_name, []))
    return str(folder)


def write_dirty_fleet(folder, seed: int) -> str:
    generator = DirtyFleetGenerator(seed)
    return write_fleet(
        folder,
        **{
            table_name: getattr(generator, table_name)() for table_name in TABLE_SCHEMAS
        },
    )


class DirtyFleetGenerator:
    CLUSTERS, GROUPS, NETWORKS, NODES, TASKS = 24, 14, 90, 150, 220

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.interface_ids = itertools.count(1)

    def one(self, *choices):
        return self.random.choice(choices)

    def below(self, limit: int) -> int:
        return self.random.randrange(limit)

    def maybe(self, value, null_rate: float = 0.1):
        return None if self.random.random() < null_rate else value

    def some(self, factory, max_size: int = 3):
        return self.maybe(
            [self.maybe(factory(), 0.05) for _ in range(self.below(max_size + 1))], 0.07
        )

    def flag(self, true_rate: float = 0.5):
        return self.maybe(self.random.random() < true_rate)

    def time(self, step_seconds: int = 60, steps: int = 20):
        return START + timedelta(
            seconds=step_seconds * self.below(steps), microseconds=self.one(0, 0, 0, 1)
        )

    def cluster_id(self):
        return self.one(
            1,
            self.below(self.CLUSTERS + 1),
            self.below(self.CLUSTERS + 1),
            self.below(5),
        )

    def node_id(self):
        return self.one(self.below(6), self.below(self.NODES + 5))

    def address(self):
        return f"10.0.{self.one(0, 0, 0, 1)}.{self.one(self.below(40), self.below(40), 255)}"

    def ip(self):
        edge_case = self.one(
            "",
            "10.0.0.01",
            "10.0.0.256",
            "::1",
            " 10.0.0.1",
            "10.0.0.1\n",
            "0.0.0.0",
            "255.255.255.255",
            None,
        )
        return self.address() if self.random.random() < 0.85 else edge_case

    def cidr(self):
        edge_case = self.one(
            "",
            "10.0.0.0/0",
            "10.0.0.0/33",
            "10.0.0.0/08",
            "fe80::/64",
            "127.1.0.0/16",
            "224.0.0.0/2",
            "255.255.255.255/32",
            None,
        )
        return (
            f"{self.address()}/{self.one(1, 23, 24, 24, 27, 28, 29, 30, 31, 32)}"
            if self.random.random() < 0.85
            else edge_case
        )

    def ip_range(self):
        start = self.below(35)
        valid_range = {
            "first": f"10.0.0.{start}",
            "last": f"10.0.0.{start + self.below(9)}",
        }
        return self.one(
            valid_range, valid_range, {"first": self.ip(), "last": self.ip()}
        )

    def mac(self, last_octet: int | None = None):
        return f"02:00:00:00:0a:{self.below(self.NODES + 30) if last_octet is None else last_octet:02x}"

    def typed_mac(self):
        edge_case = self.one(
            "2-FF-0-0-a-1",
            "02ff.0000.0A02",
            "02FF00000A03",
            "2:ff-0:0:a:1",
            "zz",
            "",
            "02:ff:00:00:0a:01\n",
            None,
        )
        return self.one(self.mac(), self.mac(), self.mac().upper(), edge_case)

    def value(self, depth: int = 2):
        """Generate a random JSON value, using object keys that the settings jobs recognize."""
        if depth == 0 or self.random.random() < 0.35:
            return self.one(
                None,
                True,
                False,
                2,
                "2",
                "true",
                -1,
                'é\n"\\',
                "",
                {},
                [],
                "FRACTION",
                ["bfq", {"b": 1, "a": None}],
            )
        keys = [
            "value",
            "value",
            "common",
            "additional_components",
            "enabled",
            "a",
            "b",
            "a/b~",
            "",
            "é",
            "metadata",
        ]
        return {self.one(*keys): self.value(depth - 1) for _ in range(self.below(4))}

    def fields(self, **defaults):
        """Return the given fields as a dict, occasionally dropping a field, nulling it or changing its type."""
        bad_values = (None, "text", 7, True, {"x": 1})
        return {
            k: self.one(*bad_values) if self.below(10) == 0 else v
            for k, v in defaults.items()
            if self.below(6)
        }

    def text(self, document):
        """Serialize a document to JSON, occasionally truncating it, appending junk or substituting a trivial value."""
        payload = json.dumps(
            document,
            indent=self.one(None, 1),
            sort_keys=self.one(True, False),
            ensure_ascii=self.one(True, False),
        )
        payload = payload.replace('"FRACTION"', "1.50")
        return (
            payload
            if self.below(8)
            else self.one(
                payload[:-1],
                payload + " x",
                payload + payload[-1],
                "null",
                "7",
                "",
                "[]",
                "{}",
                None,
            )
        )

    def hardware(self):
        disk_sizes = (
            0,
            2**20 - 1,
            400 * 2**20,
            900 * 2**20,
            20 * 2**30,
            101 * 10**9,
            256 * 2**30,
            2 * 10**12,
            None,
        )
        total_memory = self.one(
            0, 2**28 + 2**27, 2**31, 2**33, 2**33 + 2**20, 2**37, 2**41, None
        )
        return {
            "cpu": self.maybe(
                {
                    "total": self.one(0, 8, None),
                    "real": self.one(1, 2, None),
                    "spec": self.some(
                        lambda: {"frequency": self.one(2200, 2600, None)}
                    ),
                }
            ),
            "memory": self.maybe(
                {
                    "total": total_memory,
                    "devices": self.some(
                        lambda: {"size": self.one(2**32, 2**33, None)}
                    ),
                }
            ),
            "disks": self.some(
                lambda: {
                    "name": self.one("sda", "sdb", "sdc", None),
                    "size": self.one(*disk_sizes),
                },
                4,
            ),
            "interfaces": self.some(lambda: self.nic(self.typed_mac())),
            "system": {
                "manufacturer": self.one("A", "B", None),
                "serial": self.one("", "Not Specified", None, f"s{self.below(90)}"),
            },
        }

    def nic(self, mac):
        return {
            "name": self.one("eth0", "eth1", "eth10", "eth2"),
            "mac": mac,
            "ip": self.maybe(self.ip(), 0.6),
            "current_speed": self.one(1000, 1000, 1050, None),
        }

    def settings(self):
        def make_setting(*values):
            regex_rule = {
                "source": self.one("^[0-9]+$", "b", "[", "", "^$"),
                "error": self.one("Wrong", 1),
            }
            return self.fields(
                value=self.one(*values),
                regex=regex_rule,
                restrictions=self.some(lambda: self.one(*CONDITIONS), 1),
            )

        def make_section(**section_settings):
            metadata = self.fields(
                enabled=self.flag(0.8),
                restrictions=self.some(lambda: self.one(*CONDITIONS), 1),
            )
            return self.fields(metadata=metadata, **section_settings)

        return self.fields(
            common=make_section(
                debug=make_setting(True, False, "true"),
                libvirt_type=make_setting("kvm", "FRACTION"),
                a=self.value(),
                additional_components=self.value(1),
            ),
            storage=make_section(
                volumes_ceph=make_setting(True, False),
                images_ceph=make_setting(True, False, 1),
                osd_pool_size=make_setting("2", 2, "9", "two"),
            ),
            syslog=make_section(syslog_server=make_setting(None, "", "host")),
            kernel_params=make_section(
                kernel=make_setting("quiet", "elevator=bfq", ["bfq"], [], "")
            ),
            additional_components=self.fields(
                a=make_setting(True, False),
                b=True,
                storage=make_setting(False),
                enabled=self.value(),
            ),
            a=self.value(3),
            b=self.value(3),
        )

    def releases(self):
        def make_role(name):
            def make_limit():
                bounds = {
                    kind: self.maybe(self.below(4), 0.4)
                    for kind in ("min", "max", "recommended")
                }
                return {"condition": self.maybe(self.one(*CONDITIONS), 0.4), **bounds}

            def make_volume():
                allocation = {
                    "type": self.one("vg", "partition", None),
                    "policy": self.one("min", "all", "all", "full-disk", None),
                }
                return {
                    "volume": self.one("os", "image", "data", "log", None),
                    "min_mib": self.one(0, 100, 30_000, None),
                    **allocation,
                }

            role_refs = {
                key: self.some(lambda: self.one(*ROLES), 2)
                for key in ("conflicts", "update_required", "update_once")
            }
            rules = {
                "has_primary": self.flag(),
                "depends": self.maybe(self.one(*CONDITIONS), 0.5),
            }
            return {
                "name": name,
                "limits": self.some(make_limit),
                "volumes": self.some(make_volume),
                **role_refs,
                **rules,
            }

        def make_template():
            generator_spec = self.fields(
                generator=self.one("ip", "identical", "from_settings", "dice"),
                generator_arg=self.one("admin", "OS", "{OS}", "CLUSTER_NAME"),
            )
            return self.one(
                generator_spec,
                "{CLUSTER_NAME}#{CLUSTER_ID} {SITE} {{OS}}",
                [generator_spec, {"z": "{VERSION}", "regex": "{OS}"}],
                {"regex": {"a": generator_spec}},
                self.value(),
            )

        versions = [
            "2014.1",
            "2014.1-9.0",
            "2014.2-10.0",
            "2014.2-9.0-X",
            "2015.1",
            "2015.1-",
        ]
        return [
            {
                "id": release_id,
                "name": f"release {release_id}",
                "version": self.one(*versions),
                "operating_system": self.one(
                    "Ubuntu", "Ubuntu", "UBUNTU", "CentOS", "Arch"
                ),
                "can_update_from_versions": self.some(lambda: self.one(*versions))
                or [],
                "defaults": self.text(
                    {key: make_template() for key in ("a", "b/c", "{OS}", "d", "e")}
                ),
                "roles": self.maybe(
                    [
                        make_role(name)
                        for name in self.random.sample(sorted(set(ROLES)), 6)
                    ]
                    + [None]
                ),
            }
            for release_id in range(8)
        ]

    def clusters(self):
        def make_net_config():
            tags = {
                key: self.one(1, 2, 10, 12, 4094, 4095, None)
                for key in ("vlan_lo", "gre_lo", "fixed_vlan_start")
            }
            return tags | {
                "floating_ranges": self.some(self.ip_range),
                "dns_nameservers": self.some(self.ip),
                "segmentation_type": self.one("vlan", "gre", None),
                "vlan_hi": self.maybe((tags["vlan_lo"] or 9) + self.one(-1, 0, 3)),
                "gre_hi": self.one(5, 65535, 65536, None),
                "internal_cidr": self.cidr(),
                "internal_gateway": self.ip(),
                "net_manager": self.one("VlanManager", "FlatDHCPManager"),
                "fixed_cidr": self.cidr(),
                "fixed_size": self.one(8, 2**30, None),
                "fixed_amount": self.one(-1, 0, 1, 4, None),
            }

        def make_override():
            return self.fields(uid=str(self.node_id()), extra=self.value())

        return [
            {
                "id": cluster_id,
                "name": self.one(*NAMES, "{OS}")
                + str(cluster_id)
                + self.one("", " ", "\r", '"'),
                "release_id": self.below(9),
                "pending_release_id": self.maybe(self.below(9), 0.5),
                "mode": self.one("multinode", "ha_full", "ha_compact"),
                "status": self.one(
                    "new",
                    "new",
                    "deployment",
                    "stopped",
                    "operational",
                    "error",
                    "remove",
                    "update",
                    "update_error",
                ),
                "net_provider": self.one("neutron", "nova_network"),
                "cluster_type": self.one(1, 2, 5),
                "default_group_id": self.maybe(cluster_id % self.GROUPS),
                "base_attrs": self.text(
                    self.fields(
                        a=self.value(3), common=self.value(), storage=self.value()
                    )
                ),
                "editable_attrs": self.text(self.settings()),
                "replaced_info": self.text(
                    self.fields(engine=self.value(), nodes=self.some(make_override, 40))
                ),
                "net_config": self.maybe(make_net_config()),
            }
            for cluster_id in range(self.CLUSTERS)
        ]

    def networks(self):
        def make_network(network_id, cluster_id):
            return {
                "id": network_id,
                "cluster_id": self.maybe(cluster_id),
                "group_id": self.maybe(
                    self.one(cluster_id, cluster_id, self.below(99)) % self.GROUPS
                ),
                "name": self.one(
                    "admin",
                    "public",
                    "public",
                    "management",
                    "storage",
                    "fixed",
                    "private",
                ),
                "cidr": self.cidr(),
                "gateway": self.ip(),
                "vlan_start": self.one(None, None, None, 0, 10, 11, 4095),
                "notation": self.one("cidr", "ip_ranges", None),
                "use_gateway": self.flag(),
                "assign_vip": self.flag(0.7),
                "map_priority": self.maybe(self.below(3)),
                "dedicated_nic": self.flag(0.2),
                "uses_vlan_range": self.flag(0.2),
                "ip_ranges": self.some(self.ip_range),
                "vips": self.some(self.ip, 2),
            }

        return [
            make_network(network_id, self.cluster_id())
            for network_id in range(self.NETWORKS)
        ]

    def nodes(self):
        def make_interfaces(node_id):
            ids = [next(self.interface_ids) for _ in range(self.below(6))]
            self.random.shuffle(ids)
            return [
                self.nic(
                    self.one(
                        self.mac(node_id),
                        f"04:00:00:00:{node_id:02x}:0{self.below(2)}",
                        self.maybe(self.mac(), 0.6),
                    )
                )
                | {
                    "id": interface_id,
                    "type": self.one("ether", "ether", "bond"),
                    "mtu": self.one(None, 41, 42, 65536, 65537),
                    "pxe": self.flag(0.2),
                    "bond_id": self.maybe(self.one(*ids, 0), 0.5),
                    "bond_mode": self.one("802.3ad", "Broadcast", None),
                    "network_ids": self.some(
                        lambda: self.below(self.NETWORKS + 3), self.one(0, 5)
                    ),
                }
                for interface_id in ids
            ]

        def make_node(node_id, nics):
            drifted_nics = [
                self.one(nic, self.nic(nic["mac"]), nic | {"mac": self.typed_mac()})
                for nic in nics
            ]
            return {
                "id": node_id,
                "cluster_id": self.maybe(self.cluster_id(), 0.2),
                "group_id": self.maybe(self.below(self.GROUPS), 0.4),
                "name": self.maybe(self.one(*NAMES)),
                "fqdn": self.maybe(f"host-{self.below(8)}"),
                "mac": self.mac(node_id),
                "ip": self.maybe(self.ip(), 0.6),
                "power_ip": self.maybe(self.ip(), 0.8),
                "node_type": self.one(-1, -1, 1, None),
                "status": self.one(*STATUSES),
                "error_type": self.one("deploy", "provision", "deletion", None, None),
                "error_msg": self.one("", "It broke", None),
                "online": self.flag(0.8),
                "progress": self.one(0, 33, 100, -7, None),
                "pending_addition": self.flag(0.15),
                "pending_deletion": self.flag(0.15),
                "roles": self.some(lambda: self.one(*ROLES)),
                "pending_roles": self.some(lambda: self.one(*ROLES), self.one(0, 2)),
                "primary_roles": self.some(lambda: self.one(*ROLES), 1),
                "last_seen": self.time() - timedelta(minutes=10),
                "kernel_params": self.one("", "nomce", None),
                "replaced_info": self.text(self.one(*[{}] * 12, self.value())),
                "meta": self.maybe(
                    self.hardware()
                    | self.one(
                        {},
                        {"interfaces": drifted_nics},
                        {"interfaces": drifted_nics[::-1]},
                    )
                ),
                "interfaces": self.maybe(nics + [None] * self.one(0, 0, 1), 0.05),
                "leases": self.some(
                    lambda: {
                        "network_id": self.maybe(self.below(self.NETWORKS + 3)),
                        "ip": self.ip(),
                    },
                    25,
                ),
                "volumes": self.some(self.layout_item, 4),
            }

        return [
            make_node(node_id, make_interfaces(node_id))
            for node_id in range(self.NODES)
        ]

    def layout_item(self):
        size_mib = self.one(-5, 0, 100, 70_000, 3_000_000, None)
        return {
            "disk": self.one("sda", "sdb", "sdz", None),
            "volume": self.one("os", "os", "image", None),
            "size_mib": size_mib,
        }

    def roster(self):
        return [
            {
                "id": row_id,
                "sheet": self.one(None, None, "a.csv", "b c/d=e.csv", "007"),
                "name": self.one(
                    f"box{row_id}", f"box{row_id}", "a、b", self.maybe(self.one(*NAMES))
                ),
                "ip": self.one(self.ip(), f"010.1.0.{row_id}"),
                "mp_ip": self.one(self.ip(), f"10.2.0.{row_id}"),
                "cabinet": self.one(*NAMES, "\n", '"', '""', '\\"', "\\", "null"),
                "room": self.maybe(self.one(*NAMES)),
                "power_status": self.one(0, 1, None),
                "mac": self.typed_mac(),
                "use_type": self.one(-1, 2, None),
            }
            for row_id in range(120)
        ]

    def deploy_steps(self):
        def make_step(cluster_id, step_no, allow_cycles):
            idx = self.below(len(STEPS))
            upstream, downstream = (
                (STEPS, STEPS)
                if allow_cycles
                else (STEPS[:idx] or [None], STEPS[idx + 1 :] or [None])
            )
            return {
                "cluster_id": cluster_id,
                "step_no": step_no,
                "step": STEPS[idx],
                "type": self.one("group", "group", "group", "stage", "shell", None),
                "roles": self.some(lambda: self.one(*ROLES, "master")),
                **{
                    key: self.some(lambda: self.one(*upstream), 1)
                    for key in ("requires", "member_steps")
                },
                **{
                    key: self.some(lambda: self.one(*downstream), 1)
                    for key in ("required_for", "in_groups")
                },
                "stage": self.maybe(self.one(*downstream, "deploy"), 0.7),
                "strategy": self.one("one_by_one", "parallel", "parallel", None),
                "amount": self.one(-1, 0, 2, None),
            }

        return [
            make_step(n, step_no, n % 4 == 0)
            for n in range(self.CLUSTERS + 1)
            for step_no in range(self.one(2, 8, 14))
        ]

    def tasks(self):
        def make_payload():
            nodes = self.some(
                lambda: self.one(
                    self.fields(uid="1", id=1, roles=["a"], secret="x"),
                    "master",
                    [{"uid": "FRACTION", "ip": "x"}],
                )
            )
            settings = self.fields(
                debug={"level": 1},
                queue=self.fields(enabled=True, cookie="x"),
                retries=3,
            )
            service = self.fields(
                role=self.one("db", "all", ""),
                action=self.one("start", "started", "stop", "Stop"),
            )
            return self.one(
                service,
                self.fields(
                    method="m",
                    token="x",
                    args=self.fields(nodes=nodes, settings=settings),
                ),
            )

        rows = [
            {
                "id": task_id,
                "parent_id": self.maybe(
                    self.one(
                        task_id // 3,
                        task_id // 2,
                        task_id // 2,
                        self.below(self.TASKS + 5),
                    ),
                    0.25,
                ),
                "cluster_id": self.maybe(self.cluster_id()),
                "name": self.one(*TASK_NAMES),
                "status": self.one(
                    "ready", "ready", "ready", "running", "running", "running", "error"
                ),
                "progress": self.one(0, 1, 2, 55, 100, -3, None),
                "weight": self.one(0.0, 0.1, 0.4, 1.0, 1.0, 1 / 3, -1.0, 1e-7, None),
                "message": self.one("", "Task aborted", "b", "a", "é", None),
                "ts": self.maybe(self.time(steps=12)),
                "node_ids": self.some(self.node_id, 6),
                "payload": self.text(make_payload()),
            }
            for task_id in range(self.TASKS)
        ]
        return rows + [
            {
                "id": 900 + n,
                "cluster_id": n,
                "name": "cluster_deletion",
                "status": "ready",
            }
            for n in (2, self.CLUSTERS)
        ]

    def events(self, count: int, factory):
        """Generate event rows numbered by ``seq``, in random order and with some duplicates."""
        rows = [{"seq": seq, "ts": self.time()} | factory() for seq in range(count)]
        return self.shuffled(rows)

    def shuffled(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def task_messages(self):
        def make_message():
            status = self.one("ready", "error", "error", "running", "deploying")
            state = self.fields(
                status=status,
                progress=self.below(99),
                online=self.flag(0.7),
                error_type="deploy",
                error_msg=self.one("", "Boom"),
                error="e",
            )
            payloads = {
                "deploy_resp": {
                    key: value for key, value in state.items() if self.below(3)
                },
                "provision_resp": state,
                "verify_networks_resp": self.fields(
                    networks=self.some(
                        lambda: self.fields(
                            iface=self.one("eth0", "eth1"), vlans=[0, "10", 11, None]
                        )
                    )
                ),
                "multicast_verification_resp": self.fields(
                    heard=self.some(self.node_id, 9)
                ),
                "check_dhcp_resp": self.fields(
                    status="ready",
                    data=self.some(
                        lambda: self.fields(
                            iface="eth0", server_ip="10.9.0.1", mac=self.typed_mac()
                        )
                    ),
                ),
                "remove_nodes_resp": self.fields(
                    result=self.one("removed", "inaccessible", *["error"] * 9)
                ),
            }
            method = self.one(*payloads, "deploy_resp")
            foreign_keys = {
                "task_id": self.maybe(
                    self.one(self.below(30), self.below(self.TASKS + 5))
                ),
                "node_id": self.maybe(self.node_id(), 0.15),
            }
            return foreign_keys | {
                "method": method,
                "payload": self.text(payloads[method]),
            }

        return self.events(2_500, make_message)

    def agent_reports(self):
        def make_facts():
            dmi_lines = [
                *(
                    "Memory Device",
                    "Memory Device",
                    "Physical Memory Array",
                    "Memory Device ",
                    "",
                    "",
                    " ",
                ),
                *(
                    "\tSize: 2 GB",
                    " size:\t512 mb x",
                    "Size: 1 TB",
                    "Size: No Module",
                    "Cache Size: 64 kB",
                    "Size: 0 MB",
                ),
                *(
                    "\tMaximum Capacity: 8 GB",
                    "\tNumber Of Devices: 4",
                    "Size:",
                    "4 GB",
                ),
            ]
            nic_names = ("eth0", "eth0.101", "vlan7", "eth1-br", "eth1-", "", None)
            return {
                "manufacturer": self.one(" A\t", "Not Specified\n", "", " ", None),
                "serial": self.one("s", " ", None),
                "mem_total": self.one("1024kB", "2GB", "1 kB", "", None),
                "dmi": self.maybe("\n".join(self.one(*dmi_lines) for _ in range(25))),
                "nics": self.some(
                    lambda: {
                        "name": self.one(*nic_names),
                        "type": self.one("eth", "ether", "lo", None),
                        "mac": self.typed_mac(),
                        "speed": self.one("0100", "-1", "1234567890", None),
                    },
                    6,
                ),
                "blocks": self.some(
                    lambda: {
                        "name": self.one("cciss!c0d0", None),
                        "major": self.one(8, 8, 71, 72, 253, None),
                        "devpath": self.one("/pci", "/virtual/x", None),
                        "removable": self.one("0", "1", None),
                        "vendor": self.one("IBM", "ibm", None),
                        "sectors": self.one(2**33, None),
                        "block_size": self.one(0, 4096, None),
                    },
                    6,
                ),
            }

        hardware_variants = [self.fields(**self.hardware()) for _ in range(8)]

        def make_report():
            stable_report = {
                "mac": self.one(self.mac(3), self.mac(3).upper()),
                "ip": None,
                "status": None,
                "meta": self.text(hardware_variants[self.one(0, 0, 1)]),
            }
            report = {
                "mac": self.typed_mac(),
                "ip": self.ip(),
                "status": self.one(*STATUSES, None, None, "Ready"),
                "meta": self.text(self.one(*hardware_variants)),
            }
            return self.one(stable_report, report, report, report) | {
                "facts": self.maybe(make_facts(), 0.85)
            }

        return self.events(700, make_report)

    def api_requests(self):
        def make_request():
            cluster_url = f"/api/clusters/{self.cluster_id()}"
            node_url = f"/api/nodes/{self.node_id()}"
            node_keys = self.one(
                {"id": self.node_id()}, {"id": self.node_id(), "mac": self.typed_mac()}
            )
            update = self.fields(
                **node_keys,
                meta={"interfaces": self.some(lambda: {"mac": self.typed_mac()})},
                name=self.one(*NAMES),
                kernel_params="k",
                pending_deletion=self.flag(),
            )
            assignments = self.some(
                lambda: self.fields(
                    id=self.node_id(), roles=self.some(lambda: self.one(*ROLES, 5))
                )
            )
            url_suffixes = (
                "/changes/",
                "/changes//",
                "/attributes/defaults",
                "/network_configuration/neutron",
                "/network_configuration/nova_network/verify",
                "/settings",
                "0000000000000000000000/reset",
            )
            method, url, body = self.one(
                (
                    "PUT",
                    "/api/nodes",
                    [update, self.one(None, 5, update | {"name": "last"})],
                ),
                (
                    "POST",
                    "/api/nodes",
                    self.fields(
                        mac=self.typed_mac(), name=self.one(*NAMES), status="ready"
                    ),
                ),
                (self.one("DELETE", "GET", "GET", "GET"), node_url, {}),
                (
                    "PUT",
                    f"{node_url}/disks",
                    self.some(lambda: self.fields(**self.layout_item()), 5),
                ),
                ("PATCH", f"{node_url}/interfaces", []),
                (
                    "PUT",
                    "/api/notifications",
                    self.some(
                        lambda: self.fields(
                            task_id=self.below(30),
                            node_id=self.below(6),
                            status=self.one("read", "read", "unread"),
                        ),
                        9,
                    ),
                ),
                (
                    "GET",
                    "/api/logs",
                    self.fields(
                        node=self.node_id(),
                        source=self.one("os/a", "boot"),
                        older=self.flag(),
                        cursor=self.one(-1, 0, 300, 4_000, 10**9),
                    ),
                ),
                (
                    "PUT",
                    cluster_url,
                    self.fields(
                        nodes=self.some(self.node_id, 9),
                        net_provider="neutron",
                        pending_release_id=self.below(9),
                    ),
                ),
                *[
                    (
                        "POST",
                        f"/api/clusters/{self.one(1, 2, self.cluster_id())}/{self.one('', 'un')}assignment",
                        assignments,
                    )
                ]
                * 4,
                *[
                    (
                        "PATCH",
                        f"{cluster_url}/attributes",
                        self.fields(editable=self.value(4)),
                    )
                ]
                * 2,
                (
                    self.one("PUT", "put", "DELETE"),
                    self.one(
                        cluster_url + self.one(*url_suffixes),
                        "/api/v1/tasks/3",
                        "/API/CLUSTERS",
                    ),
                    {},
                ),
            )
            return {
                "end_ts": self.maybe(self.time()),
                "method": method,
                "url": url,
                "token": self.one("", None, f"made-up-é{self.below(40)}"),
                "body": self.text(body),
                "status": self.one(
                    *["200 OK"] * 6, "202 Accepted", "404 Not Found", None
                ),
                "response": self.one("text", None),
                "acks": self.some(
                    lambda: self.one("added", "failed", "failed", "failed"), 2
                ),
            }

        return self.events(1_500, make_request)

    def fixture_records(self):
        def make_node(depth):
            fields = self.fields(
                name=self.one(*NAMES),
                mac=self.typed_mac(),
                status="ready",
                cluster_id=self.one(1, 99),
                meta=self.fields(**self.hardware()),
            )
            record = self.fields(
                pk=self.one(self.node_id(), 500 + self.below(60), "FRACTION"),
                model=self.one("node", "node", "node", "Node"),
                fields=fields,
            )
            return record | (self.fields(extend=make_node(depth - 1)) if depth else {})

        def make_plugin():
            def make_release():
                return self.fields(
                    os=self.one("ubuntu", "CENTOS"),
                    version=self.one("2014.1", "2014.1-9.0", "2015.1"),
                    mode=self.some(lambda: self.one("ha", "multinode", "", 1)),
                )

            version = self.one(
                "1.9",
                "1.10",
                "1.010",
                "1.10.0",
                "1.10a",
                "1..10",
                "",
                "99999999999999999999.1",
            )
            return self.fields(
                model="plugin",
                fields=self.fields(
                    name=f"p{self.below(12)}",
                    version=version,
                    releases=self.some(make_release),
                ),
            )

        return [
            {
                "seq": seq,
                "record": self.text(self.one(make_node(self.below(4)), make_plugin()))
                or "",
            }
            for seq in range(300)
        ]

    def log_lines(self):
        def make_line(source):
            day = self.one(
                "2024-03-04",
                "2024-03-05",
                "2024-03-05",
                "2024-03-06",
                "2024-03-09",
                "2024-02-30",
                "0000-01-01",
            )
            time_of_day = self.one(
                "00:00:00", "00:05:00", "00:05:00", "13:07:59", "24:00:00"
            )
            message = self.one(
                "disk 12 failed",
                "disk 7 failed",
                "",
                " é\r",
                "$1 \\",
                "2024-03-05 01:02:03,456 77 WARN  x",
            )
            level = self.one("INFO", "WARNING", "ERROR", "ERR", "CRIT", "CRITICAL")
            local_line = (
                day
                + self.one(" ", "\t")
                + f"{time_of_day}{self.one('', '.123')} {level} {message}"
            )
            remote_line = f"{day}T{time_of_day}{self.one('', '.5Z', '+08:00')} {level.lower()}: {message}"
            header = local_line if source.startswith("local/") else remote_line
            return self.one(
                header, header, header, "", "  at frame 1", "\r", local_line
            )

        folders = [
            "host-0",
            "host-1",
            "host-2",
            "10.0.0.3",
            "10.0.0.4",
            "master",
            "odd %2F/é=+",
            "",
        ]
        files = itertools.product(folders, ("os/a", "local/b", "boot"))
        rows = [
            {
                "folder": folder,
                "source": source,
                "line_no": stride * (line_idx - 3),
                "received_at": self.time(),
                "line": make_line(source),
            }
            for (folder, source), stride in zip(
                files, itertools.cycle((1, 1_000, 9_000, 2**40))
            )
            for line_idx in range(self.one(1, 12, 60, 450))
        ]
        return self.shuffled(rows)

    def deployment_overrides(self):
        def make_document():
            uid = self.below(self.NODES)
            return self.text(
                {
                    "uid": self.one(str(uid), str(uid), uid),
                    "role": self.one("compute", None, 7),
                }
            )

        return [
            {
                "id": n,
                "cluster_id": self.one(1, 1, 2, 999),
                "upload_no": self.one(1, 2, 2),
                "document": make_document(),
            }
            for n in range(300)
        ]
