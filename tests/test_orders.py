"""Tests for the request-processing jobs, using cases that can be verified by hand."""

import itertools
from datetime import timedelta

from fleetlens.plans.orders import (
    bare_metal_install,
    create_clusters,
    selected_nodes_rollout,
)
from fleetlens.plans.steps import stage_plan
from fleetlens.sources.tables import Fleet
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.dirty_fleet import START, write_fleet

CLUSTER = {
    "id": 7,
    "name": "old",
    "mode": "ha_compact",
    "release_id": 1,
    "default_group_id": 3,
}
DEFAULTS = '{"boot":{"profile":"{OS} {CLUSTER_ID}"}}'
RELEASE = {
    "id": 1,
    "version": "6.0",
    "operating_system": "Ubuntu",
    "defaults": DEFAULTS,
}


def node(node_id: int, **overrides) -> dict:
    return {"id": node_id, "cluster_id": 7, "status": "ready"} | overrides


def test_rollout_includes_ha_controllers_and_rejects_unknown_node_ids(
    spark, tmp_path, out
):
    nodes = [
        node(1, pending_roles=["controller"]),
        node(2, roles=["controller"], status="deploying"),
        node(3),
    ]
    requests = [("provision", [1]), ("deployment", [1, 1]), ("deployment", [3, 99])]
    tasks = [
        {
            "id": n,
            "cluster_id": 7,
            "name": name,
            "status": "running",
            "node_ids": ids,
            "ts": START - timedelta(n),
        }
        for n, (name, ids) in enumerate(requests)
    ]
    input_dir = write_fleet(
        tmp_path / "in", clusters=[CLUSTER], nodes=nodes, tasks=tasks
    )
    for _ in range(2):
        selected_nodes_rollout(spark, input_dir, out)
    output = Fleet(spark, out)
    assert_same_rows(
        output.table("rollout_orders").select(
            "task_id", "node_id", "reason", "sent_status"
        ),
        [
            (0, 1, "selected", "ready"),
            (1, 1, "selected", "ready"),
            (1, 2, "ha_controller", "provisioned"),
        ],
    )
    assert collect_rows(output.table("refused_rollouts")) == [(2, 7, 99)]
    assert_same_rows(
        output.nodes.select("id", "status", "roles"),
        [
            (1, "provisioning", ["controller"]),
            (2, "deploying", ["controller"]),
            (3, "ready", None),
        ],
    )


def test_stage_plan_orders_steps_for_nodes_pending_deployment(spark, tmp_path, out):
    nodes = [
        node(1, pending_roles=["a"]),
        node(2, roles=["b"]),
        node(3, cluster_id=8, pending_addition=True),
    ]
    definitions = [
        (7, "z", "master", []),
        (7, "idle", "b", ["z"]),
        (7, "c", "*", ["idle"]),
        (8, "x", "*", ["x"]),
    ]
    steps = [
        {
            "cluster_id": cluster_id,
            "step_no": n,
            "step": name,
            "roles": [role],
            "requires": deps,
            "stage": "pre_deployment",
        }
        for n, (cluster_id, name, role, deps) in enumerate(definitions)
    ]
    input_dir = write_fleet(
        tmp_path / "in",
        clusters=[CLUSTER, CLUSTER | {"id": 8}],
        nodes=nodes,
        deploy_steps=steps,
    )
    assert_same_rows(
        stage_plan(spark, input_dir, out).drop("stage", "type"),
        [(7, "z", None, 1, False), (7, "c", 1, 2, False), (8, None, None, None, True)],
    )
    assert collect_rows(Fleet(spark, out).table("unplanned_clusters")) == [(8,)]


def test_bare_metal_install_marks_selected_nodes_provisioning_and_creates_one_task(
    spark, tmp_path, out
):
    nodes = [
        node(n, cluster_id=None, name=f"m{n}", status="discover") for n in (1, 2, 3)
    ] + [node(4)]
    input_dir = write_fleet(
        tmp_path / "in", releases=[RELEASE], nodes=nodes, tasks=[{"id": 40}]
    )
    requests_df = spark.createDataFrame(
        [(1, 1), (2, 9), (4, 1), (5, 1)], "node_id bigint, release_id bigint"
    )
    orders_df = bare_metal_install(spark, input_dir, out, requests_df)
    assert collect_rows(orders_df.select("node_id", "profile", "mirror_url")) == [
        (1, "ubuntu {CLUSTER_ID}", None)
    ]
    output = Fleet(spark, out)
    assert collect_rows(
        output.nodes.where("status = 'provisioning'").select("id", "fqdn")
    ) == [(1, "m1.fleet.test")]
    assert_same_rows(
        output.tasks.select("id", "cluster_id", "name"),
        [(40, None, None), (41, None, "provision")],
    )
    assert collect_rows(output.table("task_nodes")) == [(41, 1)]


def test_create_clusters_is_idempotent_and_writes_networks_and_changes(
    spark, tmp_path, out
):
    existing_tables = {
        "clusters": [CLUSTER],
        "networks": [{"id": 20, "group_id": 3}],
        "nodes": [node(1, group_id=5)],
    }
    input_dir = write_fleet(tmp_path / "in", releases=[RELEASE], **existing_tables)
    specs = [("new", 9), ("new", 1), ("new", 1), ("old", 1), ("bare", 1)]
    template = {
        "id": 1,
        "cidr": "10.1.0.0/24",
        "notation": "cidr",
        "use_gateway": True,
        "vips": ["x"],
    }
    requests = [
        CLUSTER | {"id": n, "name": name, "release_id": release}
        for n, (name, release) in enumerate(specs)
    ]
    request_fleet = Fleet(
        spark, write_fleet(tmp_path / "asked", clusters=requests, networks=[template])
    )
    inputs = {
        "requests": request_fleet.clusters.withColumnRenamed("id", "request_id"),
        "templates": request_fleet.networks.selectExpr(
            "*", "explode(array(0L, 1L)) AS request_id"
        ),
    }

    report_df = create_clusters(spark, input_dir, out, **inputs).select(
        "request_id", "outcome", "cluster_id", "group_id"
    )
    rejected_rows = [
        (0, "unknown_release", None, None),
        (2, "name_taken", None, None),
        (3, "name_taken", None, None),
    ]
    assert_same_rows(
        report_df, [*rejected_rows, (1, "created", 8, 6), (4, "created", 9, 7)]
    )
    assert collect_sorted_values(
        Fleet(spark, out).table("refused_clusters"), "request_id"
    ) == [0, 2, 3]
    assert "created" not in collect_sorted_values(
        create_clusters(spark, input_dir, out, **inputs), "outcome"
    )

    output = Fleet(spark, out)
    created_rows = [
        (n, "new", f'{{"boot":{{"profile":"ubuntu {n}"}}}}') for n in (8, 9)
    ]
    assert_same_rows(
        output.clusters.select("id", "status", "editable_attrs"),
        [(7, None, None), *created_rows],
    )
    assert_same_rows(
        output.networks.select(
            "id", "cluster_id", "group_id", "gateway", "ip_ranges", "vips"
        ),
        [
            (20, None, 3, None, None, None),
            (21, 8, 6, "10.1.0.1", [("10.1.0.2", "10.1.0.254")], []),
        ],
    )
    assert_same_rows(
        output.table("cluster_changes"),
        itertools.product((8, 9), ("attributes", "networks")),
    )
