"""Tests for job outputs and rerun behavior."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, inline

from fleetlens.cli import jobs
from fleetlens.plans import (
    addressing,
    audit,
    capacity,
    deployment,
    exchange,
    logs,
    maintenance,
    membership,
    network,
    reports,
    settings,
    steps,
    tasks,
)
from fleetlens.session import REQUIRED_SETTINGS
from fleetlens.sources import files
from fleetlens.sources.json_files import read_cluster
from fleetlens.sources.tables import Fleet
from tests.brute_force import EXPECTED, load_tables
from tests.compare import (
    assert_job_result,
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)
from tests.dirty_fleet import START, write_fleet


def expected(job_name: str, input_dir: str) -> list[tuple]:
    return EXPECTED[job_name][1](load_tables(input_dir))


def read_output_text(output_dir: str) -> str:
    return "".join(
        path.read_text(encoding="utf-8")
        for path in sorted(Path(output_dir).rglob("part-*"))
    )


def assert_unique(df, column: str):
    values = collect_sorted_values(df, column)
    assert len(values) == len(set(values))


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("cluster_repair", ["clusters", "tasks"]),
        ("cluster_reset", ["clusters", "nodes"]),
        ("deployment_stop", ["clusters", "nodes", "tasks"]),
        ("schema_upgrade_backfill", ["clusters", "nodes"]),
        ("node_change_merge", ["nodes"]),
        ("node_assignment_apply", ["nodes"]),
        ("node_group_assignment", ["nodes"]),
        ("fixture_load", ["nodes"]),
        ("roster_import", ["roster"]),
        ("settings_merge", ["clusters"]),
        ("primary_election", ["nodes"]),
        ("role_promotion", ["nodes"]),
        ("vip_allocation", ["networks"]),
    ],
)
def test_job_updates_tables_idempotently(spark, sample_fleet, out, name, tables):
    jobs()[name](spark, sample_fleet, out)
    jobs()[name](spark, sample_fleet, out)
    for table in tables:
        before_df, first_run_df, second_run_df = (
            Fleet(spark, sample_fleet).table(table),
            *(Fleet(spark, out, as_of=n).table(table) for n in (1, 2)),
        )
        assert first_run_df.dtypes[: len(before_df.dtypes)] == before_df.dtypes
        assert set(collect_rows(first_run_df)) != set(collect_rows(before_df))
        assert_same_rows(second_run_df, first_run_df)


def test_capacity_report_appends_snapshots_and_returns_latest(
    spark, dirty_fleet, empty_fleet, out
):
    capacity.capacity_report(spark, dirty_fleet, out)
    assert collect_sorted_values(
        capacity.capacity_report(spark, empty_fleet, out), "nodes"
    ) == [0, 0, 0]
    assert (
        Fleet(spark, out).table("capacity_log").count()
        == len(expected("capacity_report", dirty_fleet)) + 3
    )


def test_installation_report_lists_all_cluster_nodes_anonymized(
    spark, sample_fleet, out
):
    capacity.installation_report(spark, sample_fleet, out)
    tables = load_tables(sample_fleet)
    text = read_output_text(f"{out}/installation_nodes")
    reported_ids = [
        node["id"] for line in text.splitlines() for node in json.loads(line)["nodes"]
    ]
    assert sorted(reported_ids) == [node.id for node, _ in tables.cluster_nodes]
    assert not re.search(r"\d+\.\d+\.\d+\.\d+|(\w\w:){5}", text)
    assert not any(
        json.dumps(row.name) in text
        for row in tables.nodes + tables.clusters
        if row.name
    )
    assert json.loads(read_output_text(f"{out}/installation_totals"))[
        "clusters"
    ] == len(tables.clusters)


def test_roster_import_stores_accepted_rows_and_quarantines_rejected_rows(
    spark, sample_fleet, out
):
    validated_df = exchange.roster_import(spark, sample_fleet, out)
    output = Fleet(spark, out)
    existing_ids = [
        row.id for row in load_tables(sample_fleet).roster if row.sheet is None
    ]
    assert collect_sorted_values(output.roster, "id") == sorted(
        existing_ids + collect_sorted_values(validated_df.where("accepted"), "id")
    )
    assert_same_rows(
        output.table("rejected_uploads").select("id", "reasons"),
        validated_df.where("NOT accepted").select("id", "reasons"),
    )


def test_fixture_load_adds_only_inserted_nodes(spark, dirty_fleet, out):
    outcomes_df = exchange.fixture_load(spark, dirty_fleet, out)
    before_df = Fleet(spark, dirty_fleet).nodes
    output = Fleet(spark, out)
    assert before_df.exceptAll(output.nodes).isEmpty()
    assert collect_sorted_values(
        output.nodes.subtract(before_df), "id"
    ) == collect_sorted_values(outcomes_df.where("outcome = 'inserted'"), "pk")
    assert set(collect_sorted_values(output.table("rejected_fixtures"), "outcome")) == {
        "unreadable",
        "unresolved",
    }


def test_discovery_registers_each_machine_once(spark, dirty_fleet, out):
    machines_df = reports.node_discovery(spark, dirty_fleet, out)
    output = Fleet(spark, out)
    replaced_ids = set(
        collect_sorted_values(machines_df.select(explode("replaced_ids")), "col")
    )
    new_ids = set(
        collect_sorted_values(output.table("discovery_notifications"), "node_id")
    )
    assert len(new_ids) == machines_df.count() > 0
    assert (
        set(collect_sorted_values(output.nodes, "id"))
        ^ set(load_tables(dirty_fleet).by_id("nodes"))
        == new_ids | replaced_ids
    )
    assert not output.table("rejected_registrations").isEmpty()
    reports.node_discovery(spark, dirty_fleet, out)
    assert_unique(Fleet(spark, out).nodes, "mac")
    assert_unique(Fleet(spark, out).table("discovery_notifications"), "mac")


def test_validation_parses_valid_reports_and_keeps_rejected_reports_raw(
    spark, dirty_fleet, out
):
    validated_df = reports.report_validation(spark, dirty_fleet, out)
    valid_df, rejected_df = (
        Fleet(spark, out).table(f"{kind}_reports") for kind in ("valid", "rejected")
    )
    assert_same_rows(
        valid_df.select("seq", "meta.memory.total"),
        validated_df.where("valid").select("seq", "ram_bytes"),
    )
    raw_meta_by_seq = {
        report.seq: report.meta for report in load_tables(dirty_fleet).agent_reports
    }
    assert_same_rows(
        rejected_df.select("seq", "meta"),
        [
            (seq, raw_meta_by_seq[seq])
            for seq in collect_sorted_values(validated_df.where("NOT valid"), "seq")
        ],
    )


def test_node_merge_assigns_unique_ids_and_quarantines_invalid_changes(
    spark, dirty_fleet, out
):
    merged_df = membership.node_change_merge(spark, dirty_fleet, out)
    output = Fleet(spark, out)
    assert_same_rows(
        output.nodes.select("mac", "name", "kernel_params"),
        merged_df.select("mac", "name", "kernel_params"),
    )
    assert_unique(output.nodes, "id")
    assert set(
        collect_sorted_values(output.table("rejected_node_changes"), "reason")
    ) == {"bad_mac", "no_target", "unreadable_body"}


def test_every_refused_assignment_is_quarantined(spark, dirty_fleet, out):
    replayed_df = membership.node_assignment_apply(spark, dirty_fleet, out)
    faults = collect_sorted_values(
        Fleet(spark, out).table("refused_assignments"), "fault"
    )
    assert {"unknown_node", "unreadable_body"} < set(faults)
    assert sum(
        fault not in ("unknown_node", "unreadable_body") for fault in faults
    ) == sum(collect_sorted_values(replayed_df, "refused"))


def test_cluster_repair_filters_by_name_and_reports_unmatched_names(
    spark, dirty_fleet, out
):
    cluster = load_tables(dirty_fleet).clusters[1]
    summary_df = maintenance.cluster_repair(
        spark, dirty_fleet, out, names=[cluster.name, "nowhere"]
    )
    assert collect_sorted_values(summary_df.where("repaired"), "cluster_id") == [
        cluster.id
    ]
    assert collect_sorted_values(
        Fleet(spark, out).table("unmatched_cluster_names"), "name"
    ) == ["nowhere"]
    remaining_task_ids = [
        task.id
        for task in load_tables(dirty_fleet).tasks
        if task.cluster_id != cluster.id
    ]
    assert collect_sorted_values(Fleet(spark, out).tasks, "id") == remaining_task_ids


def test_cascade_delete_leaves_no_dangling_references(spark, dirty_fleet, out):
    changes = collect_rows(maintenance.removal_cascade(spark, dirty_fleet, out))
    output = Fleet(spark, out)
    references_by_table = {
        "clusters": [
            ("clusters", "id"),
            *(
                (table, "cluster_id")
                for table in ("nodes", "networks", "tasks", "deploy_steps")
            ),
        ],
        "nodes": [("nodes", "id"), ("task_messages", "node_id")],
        "tasks": [("tasks", "id"), ("task_messages", "task_id")],
        "networks": [
            ("nodes", "explode(leases.network_id)"),
            ("nodes", "explode(flatten(array_compact(interfaces.network_ids)))"),
        ],
    }
    for target, references in references_by_table.items():
        deleted_keys = {
            (row_id,)
            for table, row_id, action in changes
            if (table, action) == (target, "deleted")
        }
        assert deleted_keys
        for table, key_expr in references:
            assert not deleted_keys & set(
                collect_rows(output.table(table).selectExpr(key_expr))
            )
    assert (
        output.task_messages.count() == Fleet(spark, dirty_fleet).task_messages.count()
    )


def test_address_allocation_rerun_preserves_addresses(spark, dirty_fleet, out):
    first_run_df = addressing.address_allocation(spark, dirty_fleet, out)
    unallocated_rows = [
        row
        for name in ("vip_allocation", "address_allocation")
        for row in expected(name, dirty_fleet)
        if not row[2]
    ]
    assert sum(
        collect_sorted_values(
            Fleet(spark, out).table("exhausted_networks"), "shortfall"
        )
    ) == len(unallocated_rows)
    assert_same_rows(
        addressing.address_allocation(spark, dirty_fleet, out),
        first_run_df.replace("new", "kept", "outcome"),
    )


def test_reconciled_interfaces_match_report_and_preserve_network_config(
    spark, sample_fleet, out
):
    actions_df = network.interface_reconcile(spark, sample_fleet, out)
    before_df, after_df = (
        Fleet(spark, fleet_dir).nodes.select(inline("interfaces"))
        for fleet_dir in (sample_fleet, out)
    )
    assert_unique(after_df, "id")
    config_columns = ["id", "type", "mtu", "bond_id", "bond_mode", "network_ids"]
    removed_df = before_df.select(config_columns).subtract(
        after_df.select(config_columns)
    )
    assert collect_sorted_values(removed_df, "id") == collect_sorted_values(
        actions_df.where("action = 'delete'"), "interface_id"
    )
    assert set(
        collect_sorted_values(
            network.interface_reconcile(spark, sample_fleet, out), "action"
        )
    ) == {"keep", "skip"}


def test_each_finished_verification_gets_a_verdict(spark, dirty_fleet, out):
    failed_ids = set(
        collect_sorted_values(
            network.network_verification(spark, dirty_fleet, out), "task_id"
        )
    )
    finished_ids = [
        t.id
        for t in load_tables(dirty_fleet).tasks
        if t.name == "verify_networks" and t.status != "running"
    ]
    verdicts_df = (
        Fleet(spark, out).table("verification_verdicts").select("task_id", "status")
    )
    assert_same_rows(
        verdicts_df,
        [
            (task_id, "error" if task_id in failed_ids else "ready")
            for task_id in finished_ids
        ],
    )


def test_dhcp_offers_with_invalid_mac_are_quarantined(spark, dirty_fleet, out):
    network.rogue_dhcp(spark, dirty_fleet, out)
    assert ("zz",) in collect_rows(
        Fleet(spark, out).table("unreadable_offers").select("mac")
    )


def test_clusters_with_dependency_cycles_are_excluded_and_reported(
    spark, dirty_fleet, out
):
    waves_df = steps.rollout_waves(spark, dirty_fleet, out)
    cyclic_ids = set(
        collect_sorted_values(Fleet(spark, out).table("cyclic_clusters"), "cluster_id")
    )
    assert cyclic_ids and not cyclic_ids & set(
        collect_sorted_values(waves_df, "cluster_id")
    )


def test_settings_jobs_report_malformed_patches_and_unknown_placeholders(
    spark, dirty_fleet, out
):
    settings.settings_merge(spark, dirty_fleet, out)
    settings.settings_template_expansion(spark, dirty_fleet, out)
    assert "patch" in collect_sorted_values(
        Fleet(spark, out).table("unreadable_settings"), "origin"
    )
    assert "{SITE}" in collect_sorted_values(
        Fleet(spark, out).table("template_gaps"), "unknown"
    )


def test_finished_update_promotes_pending_release(spark, tmp_path, out):
    cluster = {"id": 1, "status": "update", "release_id": 1, "pending_release_id": 2}
    update_task = {"id": 1, "cluster_id": 1, "name": "update", "status": "ready"}
    tasks.task_outcome_apply(
        spark,
        write_fleet(tmp_path / "in", clusters=[cluster], tasks=[update_task]),
        out,
    )
    assert_same_rows(
        Fleet(spark, out).clusters.select(*cluster), [(1, "operational", 2, None)]
    )


def test_log_ingest_accounts_for_all_lines_and_feeds_downstream_jobs(
    spark, dirty_fleet, out
):
    logs.log_ingest(spark, dirty_fleet, out)
    entries_df = logs.log_ingest(spark, dirty_fleet, out)
    assert_job_result("log_ingest", entries_df.dtypes, entries_df, dirty_fleet)
    line_keys = {
        (line.folder, line.source, line.line_no)
        for line in load_tables(dirty_fleet).log_lines
        if line.line
    }
    assert sum(collect_sorted_values(entries_df, "line_count")) + Fleet(
        spark, out
    ).table("dropped_log_lines").count() == len(line_keys)
    assert list(Path(out).glob("log_entries/*/date=2024-03-05/source=boot"))
    for job in (logs.log_search, logs.log_page_requests, logs.failure_log_context):
        result_df = job(spark, out)
        assert_job_result(job.__name__, result_df.dtypes, result_df, dirty_fleet)


def test_out_of_order_incremental_ingest_matches_full_load(
    spark, dirty_fleet, tmp_path, out
):
    tables = load_tables(dirty_fleet)
    for batch_no in (1, 2, 3):
        lines = [line for n, line in enumerate(tables.log_lines) if n % 3 < batch_no]
        entries_df = logs.log_ingest(
            spark,
            write_fleet(tmp_path / str(batch_no), nodes=tables.nodes, log_lines=lines),
            out,
        )
    assert_job_result("log_ingest", entries_df.dtypes, entries_df, dirty_fleet)


def test_only_appended_logs_are_reparsed_and_search_includes_new_lines(
    spark, tmp_path, out
):
    def ship(**files: list[str]) -> str:
        lines = [
            (name, n, line)
            for name, file_lines in files.items()
            for n, line in enumerate(file_lines)
        ]
        rows = [
            {"folder": name, "source": "s", "line_no": n, "line": line}
            for name, n, line in lines
        ]
        return write_fleet(tmp_path / "in", log_lines=rows)

    header = "2024-03-05T00:00:00 err: "
    unchanged_lines = ["\ufeffx", "\ufeff\ufeff", header + "q", "\ufeff"]
    logs.log_ingest(spark, ship(quiet=unchanged_lines, busy=[header + "a"]), out)
    input_dir = ship(quiet=unchanged_lines, busy=[header + "a", header + "b"])
    expected_entries = [(12, "q\n\ufeff"), (0, "a"), (27, "b")]
    assert_same_rows(
        logs.log_search(spark, out).select("byte_offset", "text"), expected_entries
    )
    assert_same_rows(
        logs.log_ingest(spark, input_dir, out).select("byte_offset", "text"),
        expected_entries,
    )
    archive_dir = Path(Fleet(spark, out).stored.paths("log_archive")[-1])
    assert [path.name for path in archive_dir.glob("folder=*")] == ["folder=busy"]


def test_deleted_node_ids_are_not_reused(spark, tmp_path, out):
    nodes = [{"id": n, "mac": str(n)} for n in (1, 2)]
    base_request = {"ts": START, "status": "200 OK"}
    create_request = {
        "method": "POST",
        "url": "/api/nodes",
        "body": '{"mac": "02:00:00:00:00:09"}',
    }
    changes = [
        change
        for n in (2, 3)
        for change in ({"method": "DELETE", "url": f"/api/nodes/{n}"}, create_request)
    ]
    for seq, change in enumerate(changes):
        input_dir = write_fleet(
            tmp_path / str(seq),
            nodes=nodes,
            api_requests=[base_request | change | {"seq": seq}],
        )
        membership.node_change_merge(spark, input_dir, out)
    assert collect_sorted_values(Fleet(spark, out).nodes, "id") == [1, 4]


def test_externally_created_session_returns_same_rows(spark, tmp_path):
    input_dir = write_fleet(
        tmp_path,
        agent_reports=[
            {"seq": 1, "ts": START, "meta": '{"cpu": {}, "cpu": {"total": 4}}'}
        ],
    )
    external_session = spark.newSession()
    for key in REQUIRED_SETTINGS:
        external_session.conf.set(key, "false")
    assert_same_rows(
        reports.report_validation(external_session, input_dir),
        reports.report_validation(spark, input_dir),
    )


def test_request_audit_has_no_duplicates_or_tokens(spark, dirty_fleet, out):
    audit.request_audit_log(spark, dirty_fleet, out)
    assert_same_rows(
        audit.request_audit_log(spark, dirty_fleet, out),
        expected("request_audit_log", dirty_fleet),
    )
    assert list(Path(out).glob("request_audit/*/date=2024-03-06"))
    assert "made-up" not in str(collect_rows(Fleet(spark, out).table("request_audit")))


def test_task_audit_merges_later_messages_into_existing_row(spark, tmp_path, out):
    task = {"id": 1, "name": "dump", "status": "running"}
    for seq, (node_id, payload) in enumerate(
        [(5, "{}"), (None, '{"status": "ready"}'), (4, "{}")]
    ):
        message = {
            "seq": seq,
            "ts": START,
            "task_id": 1,
            "method": "m",
            "node_id": node_id,
            "payload": payload,
        }
        result_df = audit.task_audit_log(
            spark,
            write_fleet(tmp_path / str(seq), tasks=[task], task_messages=[message]),
            out,
        )
    assert_same_rows(
        result_df.select("ended_with", "answered_node_ids"), [("ready", [4, 5])]
    )


def test_audit_export_resumes_with_unsent_records(spark, tmp_path, out):
    requests = [
        {"seq": seq, "ts": START, "method": "PUT", "url": "/api/settings"}
        for seq in range(260)
    ]
    audit.audit_export_unsent(
        spark, write_fleet(tmp_path / "early", api_requests=requests[50:200]), out
    )
    exported_df = audit.audit_export_unsent(
        spark, write_fleet(tmp_path / "late", api_requests=requests), out
    )
    assert collect_sorted_values(exported_df, "external_id") == list(range(260))
    assert_same_rows(
        exported_df.groupBy("chunk_no").count(), [(1, 100), (2, 50), (3, 100), (4, 10)]
    )


@pytest.mark.parametrize("cluster_id", [1, None])
def test_manifests_can_be_fetched_by_cluster(spark, dirty_fleet, out, cluster_id):
    deployment.provisioning_manifests(spark, dirty_fleet, out)
    (path,) = Fleet(spark, out).stored.paths("manifests")
    records = map(
        json.loads,
        collect_sorted_values(read_cluster(spark, path, cluster_id), "value"),
    )
    expected_manifests = {
        row[0]: json.loads(row[3])
        for row in expected("provisioning_manifests", dirty_fleet)
        if row[1] == cluster_id
    }
    assert {
        record["node_id"]: record["manifest"] for record in records
    } == expected_manifests


def test_apply_changes_is_idempotent_and_updates_only_planned_clusters(
    spark, sample_fleet, out, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("the machine went down")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish_text", simulate_crash)
        deployment.apply_cluster_changes(spark, sample_fleet, out)
    summary_df = deployment.apply_cluster_changes(spark, sample_fleet, out).cache()
    deployment.apply_cluster_changes(spark, sample_fleet, out)

    before = Fleet(spark, sample_fleet)
    after = Fleet(spark, out)
    planned_ids, blocked_ids = (
        collect_sorted_values(summary_df.where(col("outcome") == outcome), "cluster_id")
        for outcome in ("planned", "blocked")
    )
    new_tasks_df = after.tasks.subtract(before.tasks).cache()
    assert_unique(after.tasks, "id")
    assert (
        collect_sorted_values(
            new_tasks_df.where("name = 'deploy' AND parent_id IS NULL"), "cluster_id"
        )
        == planned_ids
    )
    subtasks_df = new_tasks_df.where("parent_id IS NOT NULL")
    assert set(collect_rows(subtasks_df.select("name", "weight"))) == {
        ("node_deletion", 0.4),
        ("provision", 0.4),
        ("deployment", 1),
    }
    assert set(
        collect_sorted_values(after.table("blocking_findings"), "cluster_id")
    ) == set(blocked_ids)
    assert set(
        collect_sorted_values(after.nodes.subtract(before.nodes), "cluster_id")
    ) <= set(planned_ids)
    assert set(
        collect_sorted_values(after.table("rollout_waves"), "cluster_id")
    ) <= set(planned_ids)

    def count_addresses(fleet):
        return (
            fleet.nodes.select(explode("leases")).count()
            + fleet.networks.select(explode("vips")).count()
        )

    assert (
        count_addresses(after) - count_addresses(before)
        == sum(collect_sorted_values(summary_df, "new_addresses"))
        > 0
    )
