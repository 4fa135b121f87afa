"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from fleetlens.cli import jobs
from fleetlens.operators import logs, ordering, reports
from fleetlens.session import with_setting
from fleetlens.sources.snapshots import Draft
from fleetlens.sources.staging import stage_partitioned
from fleetlens.sources.tables import Fleet
from tests.compare import assert_same_rows
from tests.dirty_fleet import START, write_fleet, write_table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcasts(spark):
    with with_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def scanned(monkeypatch) -> list[int]:
    """Record the number of rows read by each scan, for every table written or staged during the test."""
    original_write = DataFrameWriter.parquet
    row_counts = []

    def count_and_write(writer, path):
        scans = writer._df._jdf.queryExecution().sparkPlan().collectLeaves()
        for scan in map(scans.apply, range(scans.size())):
            (
                scan.executeColumnar() if scan.supportsColumnar() else scan.execute()
            ).count()
            row_counts.append(scan.metrics().apply("numOutputRows").value())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return row_counts


@pytest.fixture(autouse=True)
def whole_scan_details(spark):
    with with_setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        yield


@pytest.mark.parametrize(
    "name",
    [
        *(
            "address_overlaps",
            "vlan_conflicts",
            "interface_audit",
            "default_nic_mapping",
            "node_networks",
            "remote_networks",
        ),
        *(
            "compatible_plugins",
            "step_targets",
            "unreachable_peers",
            "cluster_availability",
            "report_identity",
            "settings_audit",
        ),
    ],
)
def test_jobs_use_equi_joins_without_broadcasts_or_python_udfs(
    spark, dirty_fleet, no_broadcasts, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python",
        get_executed_plan(jobs()[name](spark, dirty_fleet)),
    )


def test_scans_prune_unused_nested_fields(spark, dirty_fleet):
    schemas = " ".join(
        re.findall(
            "ReadSchema: (.*)",
            get_executed_plan(jobs()["resource_totals"](spark, dirty_fleet)),
        )
    )
    assert "disks:array<struct<size:bigint>>" in schemas
    assert not re.search("interfaces|model|editable_attrs", schemas)


def test_request_filters_are_pushed_down_to_file_scan(spark, dirty_fleet):
    plan = get_executed_plan(jobs()["storage_summary"](spark, dirty_fleet))
    assert "EqualTo(method,PUT)" in plan and "StringStartsWith(url,/api/nodes/)" in plan


def test_tail_lines_applies_window_group_limit_before_shuffle(spark, dirty_fleet):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(logs.tail_lines(Fleet(spark, dirty_fleet).log_lines, 100)),
    )


def test_partitioned_staging_enables_pruning_without_changing_caller_session(
    spark, monkeypatch
):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    conf_values = []

    def record_conf_and_write(writer, path):
        conf_values.append((writer._df.sparkSession.conf.get(key), spark.conf.get(key)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_conf_and_write)
    even_df = stage_partitioned(
        spark.range(6, numPartitions=1).selectExpr("id", "id % 2 = 0 AS even"), "even"
    ).where("even")
    assert_same_rows(even_df, [(0, True), (2, True), (4, True)])
    assert re.search(r"PartitionFilters: \[[^]]*even", get_executed_plan(even_df))
    assert conf_values == [("3", "0")]


def generate_log_lines(folder: str, line_numbers: range) -> list[dict]:
    """Generate synthetic log lines, omitting the header when the line number is a multiple of 100."""
    lines = {
        n: f"2024-03-05T00:00:00 info: {n}" if n % 100 else "trace"
        for n in line_numbers
    }
    return [
        {"folder": folder, "source": "s", "line_no": n, "line": line}
        for n, line in lines.items()
    ]


def test_log_ingest_scans_parsed_lines_approximately_once(
    spark, tmp_path, out, scanned
):
    entries_df = jobs()["log_ingest"](
        spark,
        write_fleet(tmp_path / "in", log_lines=generate_log_lines("f", range(2_000))),
        out,
    )
    assert_same_rows(entries_df.groupBy("line_count").count(), [(1, 1_961), (2, 19)])
    assert_same_rows(
        Fleet(spark, out).table("dropped_log_lines"), [("f", "s", 0, 0, "trace")]
    )
    # Raw lines are scanned to compute revisions and to build the archive; parsed lines are scanned to build entries.
    assert sum(scanned) < 3.2 * 2_000


def test_log_follow_scans_batch_twice_and_idle_log_tails_once(
    spark, tmp_path, out, scanned
):
    def process_batch(filename: str, lines: list[dict]):
        scanned.clear()
        write_table(tmp_path / "in", "log_lines", lines, filename)
        return jobs()["log_follow_stream"](spark, str(tmp_path / "in"), out, entries=2)

    latest_df = process_batch(
        "1.parquet",
        generate_log_lines("busy", range(5_000))
        + generate_log_lines("quiet", range(0, 20_000, 100)),
    )
    assert_same_rows(latest_df.select("entry_no", "text"), [(1, "4999"), (2, "4998")])
    assert len([row_count for row_count in scanned if row_count >= 5_000]) == 2

    latest_df = process_batch(
        "2.parquet", generate_log_lines("busy", range(5_000, 5_002))
    )
    assert_same_rows(
        latest_df.select("entry_no", "text"), [(1, "5001"), (2, "4999\ntrace")]
    )
    assert len([row_count for row_count in scanned if row_count >= 200]) == 1


def test_ingested_reports_are_validated_once(spark, tmp_path, out, scanned):
    report_rows = [
        {"seq": seq, "ts": START, "mac": "m" if seq else "stranger", "meta": "{}"}
        for seq in range(1_000)
    ]
    input_dir = write_fleet(
        tmp_path / "in", agent_reports=report_rows, nodes=[{"id": 1, "mac": "m"}]
    )
    assert_same_rows(
        jobs()["agent_report_ingest"](spark, input_dir, out).select(
            "node_id", "last_seen"
        ),
        [(1, START)],
    )
    # Expect one scan each to deduplicate, record the keys, find distinct payloads and validate the reports.
    assert len([row_count for row_count in scanned if row_count > 100]) == 4


def test_row_numbering_distributes_skewed_key_across_partitions(spark, many_partitions):
    numbered_df = ordering.with_row_numbers(
        spark.range(8_000).withColumn("key", lit(1)), ["key"], ["id"], "row"
    )
    partition_sizes_df = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(col("row") > 0).alias("rows")
    )
    assert max(row.rows for row in partition_sizes_df.collect()) < 4_000


def test_report_matching_uses_skew_join_for_hot_key(spark, dirty_fleet, no_broadcasts):
    reports_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 'hot', string(id)) AS ip", "uuid() AS mac"
    )
    with (
        with_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        with_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        matched_df = reports.match_to_nodes(reports_df, Fleet(spark, dirty_fleet).nodes)
        matched_df.collect()
    assert re.search(r"SortMergeJoin\(skew=true\) \[ip", get_executed_plan(matched_df))


def test_report_contents_are_deduplicated_without_sorting_payloads(
    spark, tmp_path, out, monkeypatch
):
    original_append_new, plans = Draft.append_new, []

    def record_plan_and_append(draft, table, df, keys):
        plans.append(get_executed_plan(df))
        original_append_new(draft, table, df, keys)

    monkeypatch.setattr(Draft, "append_new", record_plan_and_append)
    report_values = [
        (1, None, "a"),
        (2, "m", "a"),
        (3, "n", "a"),
        (4, "m", None),
        (None, "m", "b"),
        (5, "", "c"),
    ]
    rows = [
        {"seq": seq, "ts": START, "mac": mac, "meta": meta}
        for seq, mac, meta in report_values
    ]
    changes_df = jobs()["changed_reports_stream"](
        spark, write_fleet(tmp_path / "in", agent_reports=rows * 2), out
    )
    contents_df = Fleet(spark, out).table("report_contents")
    assert contents_df.count() == 3
    assert_same_rows(
        changes_df.join(contents_df, "fingerprint").select("seq", "mac", "meta"),
        report_values[1:-1],
    )
    assert plans and not re.search(r"\bSort", plans[0])
