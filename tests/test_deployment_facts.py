"""Validate deployment documents against brute-force implementations of their upstream jobs."""

import json
from collections import Counter

import pytest

from fleetlens.plans.deployment import deployment_facts_export
from fleetlens.sources.json_files import read_cluster
from fleetlens.sources.tables import Fleet
from tests.brute_force import deployment, load_tables, network, settings
from tests.brute_force.terms import (
    canonical,
    cidr,
    group,
    held,
    items,
    leaves,
    parse_json,
    get_typed,
)
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values


def overrides(tables):
    node_overrides = set()
    for node, cluster in tables.cluster_nodes:
        uploads = group(
            tables.by("deployment_overrides", "cluster_id")[cluster.id],
            lambda row: row.upload_no,
        )
        for document in (
            parse_json(row.document) for row in uploads[max(uploads, default=None)]
        ):
            if (
                get_typed(document, "uid", str) == str(node.id)
                and not node.pending_deletion
            ):
                node_overrides.add((node.id, canonical(document)))
    assert node_overrides
    return node_overrides


@pytest.fixture(scope="module", params=["dirty_fleet", "sample_fleet"])
def export(request, spark, tmp_path_factory):
    data_dir = request.getfixturevalue(request.param)
    output_dir = str(tmp_path_factory.mktemp("facts"))
    result = deployment_facts_export(spark, data_dir, output_dir)
    assert_same_rows(
        result.where("overridden").select("node_id", "document"),
        overrides(load_tables(data_dir)),
    )
    rows = collect_rows(result.where("NOT overridden"))
    documents = {row[:3]: parse_json(row[-1]) for row in rows}
    assert len(documents) == len(rows)
    return load_tables(data_dir), documents, output_dir


def test_each_retained_node_role_has_document_with_peer_counts(export):
    tables, documents, _ = export
    node_roles = [
        (c.id, node.id, role)
        for node, c in tables.cluster_nodes
        if not node.pending_deletion
        for role in held(node)
    ]
    overrides_by_node = dict(overrides(tables))
    assert set(documents) == {
        key for key in node_roles if key[1] not in overrides_by_node
    }
    role_counts = {
        cluster_id: Counter(key[2] for key in keys)
        for cluster_id, keys in group(node_roles, lambda k: k[0]).items()
    }
    for (cluster_id, _, _), document in documents.items():
        assert {
            peer["role"]: peer["nodes"] for peer in document["peers"]
        } == role_counts[cluster_id]


def test_documents_contain_effective_settings(export):
    tables, documents, _ = export
    settings_by_cluster = group(settings.effective_settings(tables), lambda row: row[0])
    for (cluster_id, _, _), document in documents.items():
        assert set(leaves(document["settings"])) == {
            row[1:] for row in settings_by_cluster[cluster_id]
        }


def test_priority_is_earliest_wave_and_only_elected_nodes_are_primary(export):
    tables, documents, _ = export
    waves = group(
        deployment.rollout_waves(tables), lambda row: (row[0], row[2], row[3])
    )
    primary_roles = {
        (row[0], row[2], row[1]): row[4] for row in deployment.primary_election(tables)
    }
    for key, document in documents.items():
        assert document["priority"] == min((row[4] for row in waves[key]), default=None)
        assert document["role"] == primary_roles.get(key, key[2])


def test_endpoints_include_newly_allocated_admin_addresses(export):
    tables, documents, _ = export
    admin_network_ids = {
        network.id
        for network in tables.networks
        if network.name == "admin" and cidr(network.cidr)
    }
    ip_by_node = {
        row[0]: row[2]
        for row in network.address_allocation(tables)
        if row[1] in admin_network_ids and row[2]
    }
    for (_, node_id, _), document in documents.items():
        endpoints = document["network_scheme"]["endpoints"]
        actual_ips = [
            endpoint["address"].split("/")[0]
            for endpoint in endpoints
            if endpoint["network"] == "admin" and "address" in endpoint
        ]
        assert actual_ips == items([ip_by_node.get(node_id)])


def test_role_steps_are_complete_and_topologically_sorted(export):
    tables, documents, _ = export
    graphs = {
        cluster_id: (steps, edges)
        for cluster_id, steps, edges in deployment.graphs(tables)
    }
    for (cluster_id, _, role), document in documents.items():
        steps, edges = graphs.get(cluster_id, ({}, set()))
        step_roles = {name: items(step.roles) for name, step in steps.items()}
        selected = {
            name
            for name, roles in step_roles.items()
            if "*" in roles or (role in roles and "master" not in roles)
        }
        selected |= {
            src
            for src, dst in edges
            if src in steps and dst in selected and steps[dst].type == "group"
        }
        assert {step["step"] for step in document["steps"]} == {
            n for n in selected if steps[n].type not in ("group", "stage")
        }
        positions = {
            step["step"]: position
            for position, step in enumerate(document["steps"])
            if "level" in step
        }
        assert all(
            positions[src] < positions[dst]
            for src, dst in edges
            if src in positions and dst in positions
        )


def test_documents_can_be_read_by_cluster(spark, export):
    _, documents, output_dir = export
    (path,) = Fleet(spark, output_dir).stored.paths("deployment_facts")
    records = map(
        json.loads, collect_sorted_values(read_cluster(spark, path, 1), "value")
    )
    generated_records = (record for record in records if not record["overridden"])
    assert {
        (1, record["node_id"], record["role"]): record["document"]
        for record in generated_records
    } == {key: document for key, document in documents.items() if key[0] == 1}
