"""Tests on small inputs whose expected results can be verified by hand."""

from datetime import timedelta

import pytest

from fleetlens.operators.logs import LogFormat, log_entries, parse_log_records
from fleetlens.plans import (
    addressing,
    capacity,
    catalog,
    deployment,
    exchange,
    inventory,
    logs,
    maintenance,
    membership,
    network,
    settings,
    steps,
    storage,
    tasks,
)
from fleetlens.sources.tables import Fleet
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.dirty_fleet import START, write_fleet

CLUSTER = {
    "id": 1,
    "name": "one",
    "mode": "ha_compact",
    "status": "new",
    "release_id": 1,
    "default_group_id": 1,
}
SIX_NODES = [
    ["controller"],
    ["controller"],
    ["controller", "cinder"],
    ["compute", "cinder"],
    ["compute"],
    ["cinder"],
]


def members(*overrides: dict) -> list[dict]:
    return [
        {"id": node_id, "cluster_id": 1, "status": "ready"} | values
        for node_id, values in enumerate(overrides, 1)
    ]


def test_role_combination_counts_ignore_role_order(spark, tmp_path):
    input_dir = write_fleet(
        tmp_path,
        clusters=[CLUSTER],
        nodes=members(*({"roles": roles} for roles in SIX_NODES)),
    )
    counts = dict(
        collect_rows(capacity.capacity_report(spark, input_dir).drop("section"))
    )
    single_node_counts = dict.fromkeys(
        ["cinder+controller", "cinder+compute", "compute", "cinder"], 1
    )
    assert counts == {
        "one": 6,
        "allocated": 6,
        "unallocated": 0,
        "total": 6,
        "controller": 2,
        **single_node_counts,
    }


@pytest.mark.parametrize(
    ("failed", "redeployed"),
    [({1}, [1, 2, 3]), ({5, 6}, [5, 6]), ({1, 5, 6}, [1, 2, 3, 5, 6])],
)
def test_single_controller_failure_redeploys_all_controllers(
    spark, tmp_path, failed, redeployed
):
    nodes = members(
        *(
            {"roles": roles, "status": "error" if n in failed else "ready"}
            for n, roles in enumerate(SIX_NODES, 1)
        )
    )
    plan_df = deployment.deployment_plan(
        spark, write_fleet(tmp_path, clusters=[CLUSTER], nodes=nodes)
    )
    assert collect_sorted_values(plan_df, "node_id") == redeployed


def test_rollout_progress_covers_deployment_and_provisioning(spark, tmp_path):
    states = [
        ("provisioned", 100),
        ("deploying", 100),
        ("ready", 0),
        ("discover", 0),
        ("provisioning", 0),
    ]
    nodes = members(
        *({"status": status, "progress": progress} for status, progress in states)
    )
    assert collect_rows(
        tasks.rollout_progress(
            spark, write_fleet(tmp_path, clusters=[CLUSTER], nodes=nodes)
        )
    ) == [(1, 25, 50)]


def test_swap_size_is_derived_from_ram(spark, tmp_path):
    swap_by_ram = {
        2: 4,
        2048: 4096,
        2049: 2049,
        8192: 8192,
        8193: 4096,
        65536: 32768,
        65537: 4096,
        81920: 4096,
    }
    nodes = [
        {
            "id": ram,
            "meta": {"memory": {"total": ram * 2**20}, "disks": [{"name": "sda"}]},
        }
        for ram in swap_by_ram
    ]
    requirements_df = storage.volume_demands(
        spark, write_fleet(tmp_path, nodes=nodes)
    ).where("volume = 'os'")
    assert (
        dict(collect_rows(requirements_df.selectExpr("node_id", "min_mib - 15 * 1024")))
        == swap_by_ram
    )


def test_os_volume_spans_multiple_disks(spark, tmp_path):
    disks = [
        {"name": "sdb", "size": 20_000 * 2**20},
        {"name": "sda", "size": 10_000 * 2**20},
    ]
    layout_df = storage.disk_layout_plan(
        spark, write_fleet(tmp_path, nodes=[{"id": 1, "meta": {"disks": disks}}])
    )
    assert_same_rows(
        layout_df.select("disk", "volume", "size_mib"),
        [("sda", "os", 9_072), ("sdb", "os", 6_288), ("sdb", "soft", 13_284)],
    )


@pytest.mark.parametrize(
    "waves",
    [
        {
            100: "3 lead",
            200: "1 control,2 control",
            300: "4 control,6 control",
            400: "7 disk,8 disk,9 net",
            500: "10 compute",
        },
        {100: "3 lead", 200: "1 control,2 control", 300: "1 disk,4 disk", 400: "4 net"},
    ],
)
def test_waves_respect_dependencies_and_deploy_one_role_per_node_at_a_time(
    spark, tmp_path, waves
):
    groups = {
        "lead": {"strategy": "one_by_one"},
        "control": {"requires": ["lead"], "amount": 2},
        "disk": {"requires": ["control"]},
        "net": {"requires": ["control"]},
        "compute": {"requires": ["net"]},
    }
    graph = [
        {"cluster_id": 1, "step_no": n, "step": name, "type": "group", "roles": [name]}
        | groups[name]
        for n, name in enumerate(groups)
    ]
    expected = [
        (int(node), role, wave)
        for wave, text in waves.items()
        for node, role in map(str.split, text.split(","))
    ]
    nodes = [
        {"id": n, "cluster_id": 1, "roles": [row[1] for row in expected if row[0] == n]}
        for n in range(11)
    ]
    schedule_df = steps.rollout_waves(
        spark, write_fleet(tmp_path, nodes=nodes, deploy_steps=graph)
    )
    assert_same_rows(schedule_df.select("node_id", "role", "wave"), expected)


def release(version: str) -> dict:
    roles = [{"name": name, "has_primary": True} for name in ("mongo", "controller")]
    return {
        "id": 1,
        "version": version,
        "operating_system": "Ubuntu",
        "can_update_from_versions": [],
        "roles": roles,
    }


@pytest.mark.parametrize(
    ("version", "expected"),
    [
        ("2014.2-6.0", [7, 3, 2, 4, 5, 5, 5, 5, 5, 5, 6, 1, 1]),
        ("2014.1", [12, 3, 2, 4, 5, 6, 7, 8, 9, 10, 11, 1, 1]),
    ],
)
def test_controllers_deploy_after_primary_with_release_specific_batch_size(
    spark, tmp_path, version, expected
):
    roles = ["compute", "mongo", "mongo", *["controller"] * 8, "storage", "storage"]
    nodes = members(*({"roles": [role]} for role in roles))
    input_dir = write_fleet(
        tmp_path, clusters=[CLUSTER], nodes=nodes, releases=[release(version)]
    )
    wave_by_node = dict(
        collect_rows(steps.role_order_waves(spark, input_dir).select("node_id", "wave"))
    )
    assert [wave_by_node[node["id"]] // 100 for node in nodes] == expected


@pytest.mark.parametrize("job", [steps.role_order_waves, deployment.upgrade_plan])
@pytest.mark.parametrize(("marked", "leader"), [((), 1), ((2, 3), 2)])
def test_schedule_has_exactly_one_primary_regardless_of_stored_roles(
    spark, tmp_path, job, marked, leader
):
    nodes = members(
        *(
            {"roles": ["controller"], "primary_roles": ["controller"] * (n in marked)}
            for n in (1, 2, 3)
        )
    )
    clusters = [CLUSTER | {"pending_release_id": 1}]
    waves_df = job(
        spark,
        write_fleet(
            tmp_path, clusters=clusters, nodes=nodes, releases=[release("2014.2-6.0")]
        ),
    )
    assert collect_rows(
        waves_df.where("role = 'primary-controller'").select("node_id", "wave")
    ) == [(leader, 100)]


@pytest.mark.parametrize(
    "job", [maintenance.cluster_reset, membership.node_assignment_apply]
)
def test_reset_or_unassignment_clears_primary_roles(spark, tmp_path, out, job):
    nodes = members(
        *[
            {
                "status": "discover",
                "roles": ["controller"],
                "primary_roles": ["controller"],
            }
        ]
        * 2
    )
    reset_task = {
        "id": 1,
        "cluster_id": 1,
        "name": "reset_environment",
        "status": "ready",
        "node_ids": [1],
    }
    request = {
        "seq": 1,
        "ts": START,
        "method": "POST",
        "status": "200 OK",
        "body": '[{"id": 1}]',
    }
    requests = [request | {"url": "/api/clusters/1/unassignment"}]
    job(
        spark,
        write_fleet(
            tmp_path / "in",
            clusters=[CLUSTER],
            nodes=nodes,
            tasks=[reset_task],
            api_requests=requests,
        ),
        out,
    )
    assert_same_rows(
        Fleet(spark, out).nodes.select("id", "primary_roles"),
        [(1, []), (2, ["controller"])],
    )


def test_deployment_stop_deletes_task_tree_unless_superseded_by_later_rollout(
    spark, tmp_path, out
):
    history = [(1, "deploy", None), (1, "stop_deployment", None), (1, "deploy", None)]
    history += [
        (2, "deploy", None),
        (2, "node_deletion", 3),
        (2, "dump", 4),
        (2, "stop_deployment", None),
    ]
    finished_tasks = [
        {
            "id": n,
            "cluster_id": cluster_id,
            "name": name,
            "parent_id": parent_id,
            "status": "ready",
            "ts": START + timedelta(n),
        }
        for n, (cluster_id, name, parent_id) in enumerate(history)
    ]
    clusters = [CLUSTER | {"id": n, "status": "operational"} for n in (1, 2)]
    maintenance.deployment_stop(
        spark,
        write_fleet(tmp_path / "in", clusters=clusters, tasks=finished_tasks),
        out,
    )
    assert collect_sorted_values(Fleet(spark, out).tasks, "id") == [0, 1, 2, 6]
    assert_same_rows(
        Fleet(spark, out).clusters.select("id", "status"),
        [(1, "operational"), (2, "stopped")],
    )


def test_allocates_sequential_ips_from_billion_address_pool(
    spark, tmp_path, many_partitions
):
    ip_ranges = [{"first": "64.0.0.0", "last": "127.255.255.255"}]
    public_network = {
        "id": 1,
        "group_id": 1,
        "name": "public",
        "gateway": "64.0.0.2",
        "ip_ranges": ip_ranges,
    }
    input_dir = write_fleet(
        tmp_path,
        clusters=[CLUSTER],
        networks=[public_network],
        nodes=members(*[{}] * 9_000),
    )
    free_ips = (
        f"64.0.{offset // 256}.{offset % 256}" for offset in range(9_001) if offset != 2
    )
    assert_same_rows(
        addressing.address_allocation(spark, input_dir).select("node_id", "ip"),
        enumerate(free_ips, 1),
    )


def test_network_verification_reports_missing_vlan_and_unresponsive_node(
    spark, tmp_path
):
    cluster = CLUSTER | {"net_config": {"vlan_lo": 100, "vlan_hi": 104}}
    payload = '{"networks": [{"iface": "eth0", "vlans": [100, 101, 102, 103]}]}'
    input_dir = write_fleet(
        tmp_path,
        clusters=[cluster],
        networks=[{"id": 1, "group_id": 1, "name": "private"}],
        nodes=members(
            {
                "interfaces": [
                    {"id": 1, "type": "ether", "name": "eth0", "network_ids": [1]}
                ]
            }
        ),
        tasks=[
            {"id": 1, "name": "verify_networks", "status": "ready", "node_ids": [1, 2]}
        ],
        task_messages=[
            {
                "seq": 1,
                "ts": START,
                "task_id": 1,
                "node_id": 1,
                "method": "verify_networks_resp",
                "payload": payload,
            }
        ],
    )
    problems_df = network.network_verification(spark, input_dir).select(
        "node_id", "problem", "missing_vlans"
    )
    assert_same_rows(problems_df, [(1, "missing", [104]), (2, "silent", None)])


def test_plugin_versions_are_compared_numerically(spark, tmp_path):
    template = '{"model": "plugin", "fields": {"name": "p", "version": "%s"}}'
    records = [
        {"seq": n, "record": template % version}
        for n, version in enumerate(["1.9", "1.10.0", "1.10", "1.010.0"])
    ]
    assert collect_rows(
        catalog.newest_plugins(spark, write_fleet(tmp_path, fixture_records=records))
    ) == [("p", "1.10.0", 1, 4)]


def test_requested_page_matches_same_page_of_full_listing(spark, sample_fleet):
    options = {"order": ["name", "-progress"], "page_size": 10, "natural": True}
    all_pages_df = inventory.node_listing_page(spark, sample_fleet, **options)
    assert_same_rows(
        inventory.node_listing_page(spark, sample_fleet, page=3, **options),
        all_pages_df.where("page_no = 3"),
    )


@pytest.mark.parametrize(
    "options", [{"where": {"colour": "red"}}, {"order": ["-colour"]}]
)
def test_node_listing_rejects_unknown_fields(spark, empty_fleet, options):
    with pytest.raises(ValueError, match="colour"):
        inventory.node_listing_page(spark, empty_fleet, **options)


def test_log_search_rejects_unknown_level(spark, empty_fleet):
    with pytest.raises(ValueError, match="LOUD"):
        logs.log_search(spark, empty_fleet, threshold="LOUD")


def test_log_level_threshold_applies_across_formats(spark, tmp_path):
    lines = {
        "local/api": [
            "2024-03-06 00:00:00 WARNING a",
            "2024-03-06 00:00:00 ERROR b",
            "2024-03-06 00:00:01 ERROR late",
        ],
        "boot": [
            "2024-03-06T00:00:00 warning: c",
            "2024-03-06T00:00:00 err: d",
            "2024-03-06T00:00:00 emerg: e",
        ],
    }
    rows = [
        {"folder": "f", "source": s, "line_no": n, "line": line}
        for s in lines
        for n, line in enumerate(lines[s])
    ]
    matches_df = logs.log_search(
        spark,
        write_fleet(tmp_path, log_lines=rows),
        "ERROR",
        None,
        START + timedelta(seconds=1),
    )
    assert collect_sorted_values(matches_df, "text") == ["b", "d", "e"]


@pytest.mark.parametrize(("multiline", "text"), [(True, "one\nmore"), (False, "one")])
def test_parses_custom_log_format(spark, multiline, text):
    custom_format = LogFormat(
        "", r"\[(.{19})\](\w*) ", ("INFO", "ERROR"), skip="^#", multiline=multiline
    )
    lines = [
        "[2024-03-06 00:00:00] one",
        "# noise",
        "more",
        "[2024-03-06 00:00:01]error two",
    ]
    lines_df = spark.createDataFrame(
        [("f", "s", *line) for line in enumerate(lines)],
        ["folder", "source", "line_no", "line"],
    )
    entries_df = log_entries(lines_df, formats=[custom_format]).select(
        "byte_offset", "level", "text"
    )
    assert_same_rows(entries_df, [(0, "INFO", text), (39, "ERROR", "two")])


def test_parses_records_across_blocks_with_null_duplicate_and_empty_lines(spark):
    # The invalid date (month 13) is intentional test data.
    valid_header = "2024-03-05T00:00:00 info: "
    invalid_header = "2024-13-05T00:00:00 info: "
    lines = [
        "junk",
        valid_header + "a",
        valid_header + "b",
        "c",
        None,
        "",
        "d",
        "e",
        "f",
        invalid_header + "g",
        "h",
        valid_header,
    ]
    numbered_lines = [(n // 4, n, line) for n, line in enumerate(lines)] + [
        (None, None, valid_header + "unnumbered")
    ]
    rows = [
        (*file_key, *line)
        for file_key in [("f", "s"), (None, "s"), ("f", None)]
        for line in numbered_lines
    ]
    lines_df = spark.createDataFrame(
        rows * 2, "folder string, source string, block int, line_no bigint, line string"
    )
    records_df = parse_log_records(lines_df).selectExpr(
        "folder", "byte_offset", "ts IS NOT NULL", "text", "line_count"
    )
    assert_same_rows(
        records_df.where("folder = 'f'").drop("folder"),
        [
            (0, False, "junk", 1),
            (5, True, "a", 1),
            (33, True, "b\nc\nd\ne\nf", 5),
            (70, False, invalid_header + "g\nh", 2),
            (100, True, "", 1),
        ],
    )
    null_folder_df = records_df.where("folder IS NULL").select("text", "line_count")
    assert_same_rows(
        null_folder_df,
        [
            (text, 1)
            for text in ("junk", "a", "b", "d", "e", "f", invalid_header + "g", "")
        ],
    )
    assert parse_log_records(lines_df.limit(0)).isEmpty()


def test_condition_evaluation_accepts_sql_expressions(spark, tmp_path):
    input_dir = write_fleet(
        tmp_path, clusters=[CLUSTER | {"editable_attrs": '{"a": {"b": 3}}'}]
    )
    rules = {
        "large": "settings:a.b::int > 2",
        "unknown": "settings:c::boolean",
        "decided": "id = 2 AND settings:c::boolean",
    }
    result_df = settings.condition_evaluation(spark, input_dir, rules).select(
        "rule", "holds"
    )
    assert dict(collect_rows(result_df)) == {
        "large": True,
        "unknown": None,
        "decided": False,
    }


def test_fixture_load_handles_deeply_nested_records(spark, tmp_path):
    def nest_json(key: str, inner: str) -> str:
        return f'{{"{key}":' * 3_000 + inner + "}" * 3_000

    base_record = (
        '{"model":"node","fields":{"name":"inherited","meta":{"cpu":{"total":4}}}}'
    )
    nested_fields = f'{{"name":"bulky","status":{nest_json("a", "1")}}}'
    records = [
        f'{{"pk":1,"extend":{nest_json("extend", base_record)}}}',
        f'{{"pk":2,"model":"node","fields":{nested_fields}}}',
        f'{{"pk":3,"fields":{nested_fields},"extend":{base_record}}}',
        f'{{"pk":4,"model":"node","fields":{nested_fields}',
    ]
    input_dir = write_fleet(
        tmp_path,
        fixture_records=[{"seq": n, "record": text} for n, text in enumerate(records)],
    )
    assert_same_rows(
        collect_rows(
            exchange.fixture_load(spark, input_dir).select(
                "pk", "outcome", "name", "status", "cpu_total"
            )
        ),
        [
            (1, "inserted", "inherited", None, 4),
            (2, "inserted", "bulky", None, None),
            (3, "inserted", "bulky", None, 4),
            (None, "unreadable", None, None, None),
        ],
    )
