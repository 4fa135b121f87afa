"""Streams give the same result however their input is cut up, and wherever they are stopped."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, concat, lit, sha2, spark_partition_id

from fleetlens.cli import jobs
from fleetlens.plans.capacity import capacity_report
from fleetlens.session import with_setting
from fleetlens.sources import files, snapshots
from fleetlens.sources.schemas import TABLE_SCHEMAS
from fleetlens.sources.tables import Fleet
from fleetlens.streaming.logs import log_error_rate_stream, log_follow_stream
from fleetlens.streaming.reports import (
    agent_report_ingest,
    changed_reports_stream,
    node_liveness_stream,
)
from fleetlens.streaming.runner import Once, StreamJob
from fleetlens.streaming.tasks import node_status_stream, task_feedback_stream
from tests.compare import assert_job_result, assert_same_rows, collect_sorted_values
from tests.dirty_fleet import START, write_fleet, write_table

STREAMED_TABLES = {
    "agent_report_ingest": "agent_reports",
    "changed_reports_stream": "agent_reports",
    "node_liveness_stream": "agent_reports",
    "node_status_stream": "task_messages",
    "task_feedback_stream": "task_messages",
    "notification_feed_stream": "task_messages",
    "service_state_stream": "tasks",
    "log_error_rate_stream": "log_lines",
    "log_follow_stream": "log_lines",
}
NODE = {
    "id": 1,
    "mac": "02:00:00:00:00:01",
    "ip": "10.0.0.5",
    "status": "ready",
    "last_seen": START,
}


class Inbox:
    """A copy of a fleet in which the rows of one table arrive file by file."""

    def __init__(self, fleet: str, folder: Path, table: str):
        self.folder = str(folder)
        self.table = table
        self.deliveries = 0
        (folder / f"{table}.parquet").mkdir(parents=True)
        for name in set(TABLE_SCHEMAS) - {table}:
            shutil.copyfile(f"{fleet}/{name}.parquet", folder / f"{name}.parquet")
        self.rows = pq.read_table(f"{fleet}/{table}.parquet").to_pylist()

    def deliver(self, rows: list[dict]) -> str:
        self.deliveries += 1
        write_table(self.folder, self.table, rows, f"{self.deliveries}.parquet")
        return self.folder


def make_stream_input(tmp_path: Path, table: str, **tables) -> Inbox:
    return Inbox(write_fleet(tmp_path / "fleet", **tables), tmp_path / "inbox", table)


def after(seconds: int):
    return START + timedelta(seconds=seconds)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_shuffled_batches_over_two_runs_give_the_batch_result(
    spark, dirty_fleet, tmp_path, out, monkeypatch, name
):
    monkeypatch.setattr(snapshots, "MAX_PARTS", 2)
    inbox = Inbox(dirty_fleet, tmp_path / "inbox", STREAMED_TABLES[name])
    jobs()[name](spark, inbox.deliver(inbox.rows[0::3]), out)
    inbox.deliver(inbox.rows[1::3] + inbox.rows[:30])
    result = jobs()[name](
        spark, inbox.deliver(inbox.rows[2::3]), out, files_per_batch=1
    )
    assert Fleet(spark, out).stored.version == 3
    assert_job_result(name, result.dtypes, result, dirty_fleet)


@pytest.mark.parametrize(
    "published", [False, True], ids=["before its commit", "after its commit"]
)
@pytest.mark.parametrize("job", [node_status_stream, log_error_rate_stream])
def test_a_batch_that_fails_is_counted_once(
    spark, dirty_fleet, tmp_path, out, monkeypatch, job, published
):
    inbox = Inbox(dirty_fleet, tmp_path / "inbox", STREAMED_TABLES[job.__name__])
    job(spark, inbox.deliver(inbox.rows[0::2]), out)
    publish = files.publish_text

    def crash(*arguments):
        if published:
            publish(*arguments)
        raise OSError("the machine went down")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went down"
    ):
        patch.setattr(files, "publish_text", crash)
        job(spark, inbox.deliver(inbox.rows[1::2]), out)
    result = job(spark, inbox.deliver(inbox.rows[:50]), out)
    assert_job_result(job.__name__, result.dtypes, result, dirty_fleet)


def test_a_late_heartbeat_withdraws_an_outage_from_the_feed(spark, tmp_path, out):
    inbox = make_stream_input(tmp_path, "agent_reports", nodes=[NODE])
    stranger = {"seq": 1, "ts": after(300), "ip": "10.9.9.9"}
    assert_same_rows(
        node_liveness_stream(spark, inbox.deliver([stranger]), out),
        [(1, after(180), "offline")],
    )
    assert_same_rows(Fleet(spark, out).table("node_online"), [(1, False, None)])

    assert node_liveness_stream(
        spark, inbox.deliver([{"seq": 2, "ts": after(180), "ip": NODE["ip"]}]), out
    ).isEmpty()
    assert collect_sorted_values(Fleet(spark, out).table("liveness_feed"), "delta") == [
        -1,
        1,
    ]
    assert_same_rows(Fleet(spark, out).table("node_online"), [(1, True, after(360))])


def read_latest_part(spark, out, table):
    stored = Fleet(spark, out).stored
    return stored.read_parts(table, stored.parts(table)[-1:])


def test_a_batch_looks_only_at_the_nodes_that_it_hears_or_whose_time_runs_out(
    spark, tmp_path, out
):
    nodes = [
        NODE | {"id": n, "mac": str(n), "ip": str(n), "last_seen": after(100 * n)}
        for n in range(1, 6)
    ]
    inbox = make_stream_input(tmp_path, "agent_reports", nodes=nodes)
    node_liveness_stream(spark, inbox.deliver([{"seq": 1, "ts": after(300)}]), out)
    changes = node_liveness_stream(
        spark, inbox.deliver([{"seq": 2, "ts": after(450), "ip": "4"}]), out
    )
    assert_same_rows(changes, [(1, after(280), "offline"), (2, after(380), "offline")])
    assert collect_sorted_values(
        read_latest_part(spark, out, "node_online"), "node_id"
    ) == [2, 4]


def test_a_batch_settles_only_the_trees_that_it_touches(spark, tmp_path, out):
    parents = {1: None, 2: 1, 3: 2, 4: None, 5: 4}
    tasks = [
        {"id": n, "parent_id": parent, "name": "super", "status": "running"}
        for n, parent in parents.items()
    ]
    inbox = make_stream_input(tmp_path, "task_messages", tasks=tasks)
    for seq, (task_id, status) in enumerate([(5, "ready"), (3, "error"), (3, "ready")]):
        message = {
            "seq": seq,
            "ts": after(seq),
            "task_id": task_id,
            "payload": f'{{"status": "{status}"}}',
        }
        result = task_feedback_stream(spark, inbox.deliver([message]), out)
    assert collect_sorted_values(result, "status") == ["ready"] * 5
    assert collect_sorted_values(read_latest_part(spark, out, "tasks"), "id") == [
        1,
        2,
        3,
    ]


def test_a_repeat_counts_once_however_late_it_comes(spark, tmp_path, out):
    inbox = make_stream_input(tmp_path, "task_messages", nodes=[NODE])
    first = {
        "seq": 1,
        "ts": START,
        "node_id": 1,
        "method": "deploy_resp",
        "payload": "{}",
    }
    for message in (
        first,
        first | {"seq": 2, "ts": START + timedelta(days=4_000)},
        first,
    ):
        inbox.deliver([message])
    assert collect_sorted_values(
        node_status_stream(spark, inbox.folder, out, files_per_batch=1), "applied"
    ) == [2]
    assert not Path(out, "_progress/state").exists()


def test_a_large_batch_gets_more_tasks_than_the_session_would_give_it(
    spark, tmp_path, out
):
    meta = concat(*(sha2(concat(lit(f"{n} "), "id"), 512) for n in range(8)))
    reports = spark.range(40_000, numPartitions=8).select(
        col("id").alias("seq"), meta.alias("meta")
    )
    reports.write.parquet(f"{tmp_path}/in/agent_reports.parquet")
    job = StreamJob(spark, "sizes", f"{tmp_path}/in", out, 8)
    largest = []

    def measure(batch, _draft):
        for rows in (batch, batch.repartition("meta")):
            sizes = collect_sorted_values(
                rows.groupBy(spark_partition_id()).count(), "count"
            )
            assert sum(sizes) == 40_000
            largest.append(max(sizes))

    with with_setting(spark, "spark.sql.shuffle.partitions", "2"):
        keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")
        before = [spark.conf.get(key) for key in keys]
        job.run(job.source("agent_reports"), measure, Once(["seq"], "ts"))
        assert [spark.conf.get(key) for key in keys] == before
    assert max(largest) < 12_000


def test_late_reports_take_their_place_among_the_changes(spark, tmp_path, out):
    inbox = make_stream_input(tmp_path, "agent_reports")

    def changes(contents: dict[int, str]):
        rows = [
            {"seq": seq, "ts": after(seq), "mac": "m", "meta": meta}
            for seq, meta in contents.items()
        ]
        return changed_reports_stream(spark, inbox.deliver(rows), out).select(
            "seq", "change_no"
        )

    assert_same_rows(changes({2: '{"a":1,"b":2}', 4: '{ "b": 2, "a": 1 }'}), [(2, 1)])
    assert_same_rows(changes({1: '{"a":1,"b":2}', 3: "{}"}), [(1, 1), (3, 2), (4, 3)])
    assert Fleet(spark, out).table("report_contents").count() == 2


def test_a_late_header_splits_the_entry_it_falls_into(spark, tmp_path, out):
    inbox = make_stream_input(tmp_path, "log_lines")

    def newest(lines: dict[int, str]):
        rows = [
            {"folder": "f", "source": "s", "line_no": number, "line": line}
            for number, line in lines.items()
        ]
        return log_follow_stream(spark, inbox.deliver(rows), out, entries=2).select(
            "entry_no", "text"
        )

    header = "2024-03-05T00:00:00 info: "
    assert_same_rows(
        newest({1: header + "a", 2: header + "b", 4: "trace"}),
        [(2, "a"), (1, "b\ntrace")],
    )
    assert_same_rows(newest({3: header + "c"}), [(2, "b"), (1, "c\ntrace")])


def test_following_null_repeated_and_empty_lines(spark, tmp_path, out):
    header = "2024-03-05T00:00:00 info: "
    lines = {
        None: header + "x",
        1: header + "a",
        2: header + "b",
        3: None,
        4: "",
        5: "more",
        6: header + "c",
    }
    logs = [{"folder": "f", "source": "s"}, {"source": "s"}, {"folder": "f"}]
    rows = [
        log | {"line_no": number, "line": line}
        for log in logs
        for number, line in lines.items()
    ]
    newest = log_follow_stream(
        spark,
        make_stream_input(tmp_path, "log_lines").deliver(rows * 2),
        out,
        entries=2,
    )
    assert_same_rows(
        newest.select("folder", "entry_no", "text"),
        [
            ("f", 1, "c"),
            ("f", 2, "b\nmore"),
            (None, 1, "c"),
            (None, 2, "b"),
            (None, 3, "a"),
        ],
    )


def test_ingest_sorts_reports_and_updates_the_node_table(spark, tmp_path, out):
    admin = {"id": 1, "name": "admin", "cidr": "10.0.0.0/24"}
    inbox = make_stream_input(tmp_path, "agent_reports", nodes=[NODE], networks=[admin])
    # The cut-off JSON is made up for the test.
    reports = [
        {
            "seq": 1,
            "ts": after(1),
            "ip": NODE["ip"],
            "meta": '{"disks": [{"name": "sda", "size": 7}]}',
        },
        {"seq": 2, "ts": after(2), "ip": NODE["ip"], "meta": '{"disks": ['},
        {"seq": 3, "ts": after(3), "ip": "10.0.0.6"},
    ]
    agent_report_ingest(spark, inbox.deliver(reports * 2), out)
    written = Fleet(spark, out)
    assert_same_rows(
        written.table("rejected_reports").select("seq", "reasons"),
        [(2, ["bad_mac", "bad_meta"])],
    )
    assert collect_sorted_values(written.table("unmatched_reports"), "seq") == [3]
    assert collect_sorted_values(
        written.table("hardware_changes").where("needs_replanning"), "node_id"
    ) == [1]
    assert_same_rows(
        written.nodes.select("last_seen", "meta.disks"),
        [(after(1), [("sda", None, 7)])],
    )


def test_ingest_keeps_the_last_write_of_each_field_and_all_that_it_sets_aside(
    spark, tmp_path, out
):
    admin = {"id": 1, "name": "admin", "cidr": "10.0.0.0/24"}
    nodes = [
        NODE,
        NODE | {"id": 2, "ip": None},
        NODE | {"id": 3, "mac": None, "ip": "10.0.0.7"},
    ]
    inbox = make_stream_input(tmp_path, "agent_reports", nodes=nodes, networks=[admin])
    sender = {"mac": NODE["mac"], "ip": NODE["ip"]}
    # The cut-off JSON and the unknown status are made up for the test.
    contents = [
        sender | {"meta": '{"disks": [{"size": 5}]}'},
        sender | {"meta": '{"disks": [{"size": 7}]}', "ts": after(0)},
        sender | {"meta": '{"disks": [{"size": 9}]}', "ts": None},
        sender | {"meta": '{"interfaces": [{}, {}]}'},
        sender | {"status": "error"},
        sender | {"status": "discover"},
        sender | {"meta": '{"disks": [], "interfaces": []}'},
        sender,
        *[sender | {"meta": "{"}, sender | {"status": "odd"}, {"mac": "stranger"}, {}]
        * 2,
        {"seq": None},
        {"ip": "10.0.0.7", "status": "discover"},
    ]
    reports = [
        {"seq": seq, "ts": after(seq)} | content for seq, content in enumerate(contents)
    ]
    assert_same_rows(
        agent_report_ingest(spark, inbox.deliver(reports * 2), out),
        [
            (1, "error", NODE["ip"], after(7), 7, 2, True),
            (2, "ready", None, START, 0, 0, False),
            (3, "discover", "10.0.0.7", after(17), 0, 0, False),
        ],
    )
    written = Fleet(spark, out)
    assert collect_sorted_values(written.table("rejected_reports"), "seq") == [
        8,
        9,
        12,
        13,
    ]
    assert_same_rows(
        written.table("unmatched_reports").select("seq"),
        [(10,), (11,), (14,), (15,), (None,)],
    )


@pytest.mark.parametrize(
    ("job", "node_id", "unknown"),
    [
        (node_status_stream, 9, "unknown_node"),
        (task_feedback_stream, None, "unknown_task"),
    ],
)
def test_unusable_messages_are_quarantined(spark, tmp_path, out, job, node_id, unknown):
    message = {"ts": START, "task_id": 9, "node_id": node_id, "method": "deploy_resp"}
    inbox = make_stream_input(tmp_path, "task_messages", nodes=[NODE])
    job(
        spark,
        inbox.deliver(
            [
                message | {"seq": 1, "payload": "{"},
                message | {"seq": 2, "payload": "{}"},
            ]
        ),
        out,
    )
    rejected = Fleet(spark, out).table("rejected_messages")
    assert_same_rows(
        rejected.select("seq", "reason"), [(1, "unreadable"), (2, unknown)]
    )


def test_a_stream_that_has_had_no_input_shows_the_stored_state(spark, tmp_path, out):
    inbox = make_stream_input(tmp_path, "task_messages", nodes=[NODE])
    assert_same_rows(
        node_status_stream(spark, inbox.folder, out).select("status", "applied"),
        [("ready", 0)],
    )


def test_a_stream_refuses_the_folder_of_another_job(spark, empty_fleet, out):
    capacity_report(spark, empty_fleet, out)
    with pytest.raises(ValueError, match="folder of its own"):
        node_status_stream(spark, empty_fleet, out)


def test_a_stream_refuses_tables_that_come_without_their_progress(
    spark, empty_fleet, tmp_path, out
):
    log_error_rate_stream(spark, empty_fleet, out)
    shutil.copytree(out, tmp_path / "copy", ignore=shutil.ignore_patterns("_progress"))
    with pytest.raises(ValueError, match="is missing"):
        log_error_rate_stream(spark, empty_fleet, str(tmp_path / "copy"))
