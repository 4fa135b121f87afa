"""Tests for data source readers and writers."""

import hashlib
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error, translate

from fleetlens.operators import logs
from fleetlens.plans import exchange
from fleetlens.plans.logs import log_ingest
from fleetlens.session import with_setting
from fleetlens.sources import (
    backup,
    files,
    formats,
    log_files,
    sheets,
    snapshots,
    staging,
)
from fleetlens.sources.snapshots import SnapshotStore
from fleetlens.sources.tables import Fleet
from tests.brute_force import load_tables
from tests.brute_force.logs import files as files_of
from tests.compare import assert_same_rows, collect_sorted_values


class TestSnapshotStore:
    def test_failed_commit_leaves_tables_unchanged(self, spark, out):
        with SnapshotStore(spark, out).commit("first") as txn:
            txn.replace("a", spark.range(1))
        with pytest.raises(Exception, match="lost"), SnapshotStore(spark, out).commit(
            "second"
        ) as txn:
            txn.replace("a", spark.range(5))
            txn.replace(
                "b",
                spark.range(1).select(raise_error(lit("lost")).cast("int").alias("id")),
            )
        store = SnapshotStore(spark, out)
        assert (collect_sorted_values(store.read("a"), "id"), store.read("b")) == (
            [0],
            None,
        )

    def test_rejects_conflicting_commit_from_second_writer(self, spark, out):
        first_writer = SnapshotStore(spark, out)
        second_writer = SnapshotStore(spark, out)
        with first_writer.commit("first") as txn:
            txn.append("a", spark.range(1))
        with pytest.raises(FileExistsError), second_writer.commit("second") as txn:
            txn.append("a", spark.range(2))
        assert SnapshotStore(spark, out).read("a").count() == 1

    def test_upsert_matches_null_keys_and_compacts_parts(self, spark, out, monkeypatch):
        monkeypatch.setattr(snapshots, "MAX_PARTS", 3)
        store, expected = SnapshotStore(spark, out), {}
        for version in range(5):
            updates = {None: version, version % 3: version}
            with store.commit(str(version)) as txn:
                txn.upsert(
                    "t",
                    spark.createDataFrame(updates.items(), "key int, value int"),
                    ["key"],
                )
            expected |= updates
            assert_same_rows(store.read("t"), expected.items())
        assert len(store.parts("t")) == 2

    def test_replace_groups_can_delete_all_rows_in_group(self, spark, out, monkeypatch):
        monkeypatch.setattr(snapshots, "MAX_PARTS", 3)
        store, state = SnapshotStore(spark, out), {}
        for updates in [
            {1: [1, 2], 2: [3]},
            {1: [4], 3: [5, 6]},
            {2: [], 3: [7]},
            {1: []},
            {2: [8]},
        ]:
            state |= updates
            rows, expected = (
                [(key, value) for key in groups for value in groups[key]]
                for groups in (updates, state)
            )
            with store.commit("next") as txn:
                keys_df = spark.createDataFrame(list(updates), "int").toDF("key")
                txn.replace_groups(
                    "t", spark.createDataFrame(rows, "key int, value int"), keys_df
                )
            assert_same_rows(SnapshotStore(spark, out).read("t"), expected)

    def test_open_reads_only_latest_manifest(self, spark, out, monkeypatch):
        store = SnapshotStore(spark, out)
        read_calls = []
        read_text = files.read_text
        for version in range(11):
            with store.commit(str(version)):
                assert SnapshotStore(spark, out).version == version
        monkeypatch.setattr(
            files,
            "read_text",
            lambda *args: read_calls.append(args) or read_text(*args),
        )
        assert (SnapshotStore(spark, out).last_label, len(read_calls)) == ("10", 1)

    def test_output_dir_falls_back_to_input_tables(
        self, spark, dirty_fleet, out, tmp_path
    ):
        Fleet.for_writing(spark, dirty_fleet, out).publish(
            "nodes", Fleet(spark, dirty_fleet).nodes.where("id = 1")
        )
        Fleet.for_writing(spark, out, str(tmp_path / "next")).publish(
            "other", spark.range(1)
        )
        fleet = Fleet(spark, str(tmp_path / "next"))
        assert (fleet.nodes.count(), fleet.clusters.count()) == (
            1,
            len(load_tables(dirty_fleet).clusters),
        )
        with pytest.raises(ValueError, match="built on it"):
            Fleet.for_writing(spark, str(tmp_path / "next"), out)


def test_scratch_scope_deletes_only_tables_staged_inside_it(spark):
    outer_df = staging.stage(spark.range(3))
    with staging.scratch_scope(spark):
        (scoped_df,) = staging.run_concurrently(spark, lambda: staging.stage(outer_df))
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())
    assert outer_df.count() == 3


def test_stage_with_cleanup_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(staging.stage(spark.range(3)))
        return intermediate_dfs[0].distinct()

    assert collect_sorted_values(
        staging.stage_with_cleanup(spark, build_result), "id"
    ) == [0, 1, 2]
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        staging.get_shared_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:/x/"}, sparkContext=context
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


class TestBackup:
    def test_restored_backup_is_readable_by_jobs(self, spark, dirty_fleet, tmp_path):
        exchange.fleet_backup(spark, dirty_fleet, f"{tmp_path}/saved")
        exchange.fleet_restore(spark, f"{tmp_path}/saved", f"{tmp_path}/back")
        assert_same_rows(
            Fleet(spark, f"{tmp_path}/back").nodes, load_tables(dirty_fleet).nodes
        )

    def test_backup_rejects_existing_target(self, spark, tmp_path):
        with pytest.raises(FileExistsError):
            backup.back_up(spark, {"t": spark.range(1)}, str(tmp_path))

    @pytest.mark.parametrize("name", ["missing", "unfinished"])
    def test_restore_rejects_missing_or_incomplete_backup(
        self, spark, tmp_path, out, name
    ):
        spark.range(1).write.parquet(f"{tmp_path}/unfinished/t.parquet")
        with pytest.raises(FileNotFoundError):
            backup.restore(spark, f"{tmp_path}/{name}", out)

    def test_restore_rejects_row_count_mismatch(self, spark, tmp_path, out):
        backup.back_up(spark, {"t": spark.range(3)}, f"{tmp_path}/saved")
        spark.range(1).write.mode("append").parquet(f"{tmp_path}/saved/t.parquet")
        with pytest.raises(ValueError, match="lost or gained"):
            backup.restore(spark, f"{tmp_path}/saved", out)
        assert not Path(out).exists()


def test_csv_checksum_detects_modified_file(spark, many_partitions, tmp_path, out):
    lines = ["head", "|a\r\nb|,1", *map(str, range(50))]
    lines_df = spark.createDataFrame(
        list(enumerate(lines, 1))[::-1], "line_no bigint, line string"
    )
    written_df = sheets.write_checksummed_csv(lines_df, out, "sheet.csv")
    lines += [
        "",
        f"Checksum,{hashlib.md5('\r\n'.join([*lines, '']).encode()).hexdigest()}",
    ]
    assert_same_rows(written_df, enumerate(lines, 1))
    assert Path(out, "sheet.csv").read_bytes().decode() == "\r\n".join([*lines, ""])
    sheets.verify_csv_checksum(spark, f"{out}/sheet.csv")
    (tmp_path / "edited.csv").write_bytes(
        Path(out, "sheet.csv").read_bytes().replace(b"|,1", b"|,2")
    )
    with pytest.raises(ValueError, match="checksum"):
        sheets.verify_csv_checksum(spark, f"{tmp_path}/edited.csv")


def test_csv_round_trip_distinguishes_null_from_strings(spark, out):
    strings_df = spark.createDataFrame(
        [None, "", " ", "N", r"\N", r"\\N", '""', "a\r\nb"], "string"
    )
    formats.write_table(strings_df, out, "csv")
    assert_same_rows(
        formats.read_table(spark, out, "csv", strings_df.schema), strings_df
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_export_preserves_selected_fields(spark, dirty_fleet, file_format):
    fields = ["node_ids", "ts", "weight", "id"]
    exported_df = exchange.table_export(
        spark, dirty_fleet, table="tasks", fields=fields, file_format=file_format
    )
    assert_same_rows(
        exported_df,
        [[task[name] for name in fields] for task in load_tables(dirty_fleet).tasks],
    )


def test_export_import_round_trip(spark, dirty_fleet, empty_fleet, out):
    exchange.table_export(spark, dirty_fleet, out, table="networks", file_format="json")
    (source,) = Fleet(spark, out).stored.paths("networks_json")
    imported_df = exchange.table_import(
        spark, empty_fleet, table="networks", source=source, file_format="json"
    )
    assert_same_rows(imported_df, load_tables(dirty_fleet).networks)


def test_jdbc_import_partitions_by_range_and_decodes_json(
    spark, dirty_fleet, empty_fleet, monkeypatch
):
    nodes_df = Fleet(spark, dirty_fleet).nodes
    jdbc_calls = []

    def fake_jdbc(_reader, _url, table, *partition_args):
        jdbc_calls.append(partition_args)
        return (
            formats.encode_nested_columns(nodes_df)
            if table == "nodes"
            else spark.sql(f"SELECT * FROM {table}")
        )

    nodes_df.createOrReplaceTempView("nodes")
    monkeypatch.setattr(type(spark.read), "jdbc", fake_jdbc)
    assert_same_rows(
        exchange.table_import(spark, empty_fleet, table="nodes", source="jdbc:made-up"),
        nodes_df,
    )
    assert jdbc_calls[-1] == ("id", 0, nodes_df.count() - 1, 8)


class TestLogFiles:
    @pytest.fixture(autouse=True)
    def small_splits(self, spark, many_partitions):
        with with_setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
            yield

    def test_preserves_line_order_across_part_files_and_splits(
        self, spark, dirty_fleet, out
    ):
        lines_df = Fleet(spark, dirty_fleet).log_lines
        log_files.write_log_archive(lines_df, out)
        assert (
            max(
                len(list(log_dir.glob("part-*")))
                for log_dir in Path(out).glob("folder=*/*")
            )
            > 1
        )
        parsed_df = logs.parse_log_records(
            log_files.read_log_archive(spark, out)
        ).where("ts IS NOT NULL")
        assert_same_rows(
            parsed_df.drop("line_no"),
            logs.log_entries(lines_df, block_bits=1).drop("line_no"),
        )

    def test_reads_archive_without_listing_log_files(self, spark, out):
        lines_df = spark.range(300).selectExpr(
            "string(id) AS folder", "'s' AS source", "id AS line_no", "'a' AS line"
        )
        log_files.write_log_archive(lines_df, out)
        (log_path,) = Path(out).glob("folder=7/source=s/*")
        assert log_path.read_text() == "a\n"
        log_path.write_text("b\n")
        archive_df = log_files.read_log_archive(spark, out)
        assert not [path for path in archive_df.inputFiles() if path.endswith(".txt")]
        assert_same_rows(
            archive_df.select("folder", "line"),
            [(str(n), "b" if n == 7 else "a") for n in range(300)],
        )

    @pytest.mark.parametrize(
        "mounted", [(True, True), (True, False), (False, True), (False, False)]
    )
    def test_archive_round_trip_across_file_systems(
        self, spark, out, monkeypatch, mounted
    ):
        # These names and lines are synthetic edge cases.
        names = ["", "..", "a/b c+%2F", "é*~=:"]
        lines = ["\ufeffa", "", "b\r", "é", ""]
        rows = [(name, name, n, line) for name in names for n, line in enumerate(lines)]
        lines_df = spark.createDataFrame(
            rows * 2, "folder string, source string, line_no bigint, line string"
        )
        write_resolver, read_resolver = (
            files.mounted_path if is_mounted else lambda *_: None
            for is_mounted in mounted
        )
        monkeypatch.setattr(files, "mounted_path", write_resolver)
        with with_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
            log_files.write_log_archive(lines_df, out)
        monkeypatch.setattr(files, "mounted_path", read_resolver)
        actual_rows = sorted(log_files.read_log_archive(spark, out).collect())
        assert [(row.folder, row.source, row.line) for row in actual_rows] == [
            (*row[:2], row[3]) for row in rows
        ]

    def test_ingests_syslog_directory(self, spark, dirty_fleet, tmp_path):
        root = tmp_path / "var log+"
        for (folder, source), lines in files_of(load_tables(dirty_fleet)).items():
            if folder := folder.replace("/", "_"):
                (root / folder / source).parent.mkdir(parents=True, exist_ok=True)
                (root / folder / f"{source}.log").write_bytes(
                    "".join(f"{line.line}\n" for line in lines).encode()
                )
        actual_df = log_ingest(spark, dirty_fleet, syslog_dir=str(root))
        expected_df = logs.log_entries(
            Fleet(spark, dirty_fleet).log_lines.where("folder != ''")
        )
        assert_same_rows(
            actual_df.drop("node_id"),
            expected_df.drop("line_no").withColumn(
                "folder", translate("folder", "/", "_")
            ),
        )

    def test_reingest_replaces_rewritten_log_and_counts_bom_in_offsets(
        self, spark, empty_fleet, tmp_path, out
    ):
        (tmp_path / "logs/host").mkdir(parents=True)
        log_path = tmp_path / "logs/host/boot.log"
        line = "2024-03-05T00:00:00 info: a\n"
        for text, offsets in [
            (line * 3, [0, 28, 56]),
            (f"\ufeff{line}{line}".strip(), [3, 31]),
            ("junk", []),
        ]:
            log_path.write_text(text, encoding="utf-8")
            assert (
                collect_sorted_values(
                    log_ingest(spark, empty_fleet, out, str(tmp_path / "logs")),
                    "byte_offset",
                )
                == offsets
            )
