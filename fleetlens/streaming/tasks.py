"""Streaming jobs for tasks and their response messages."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import feedback
from fleetlens.operators.folds import apply_writes
from fleetlens.operators.lookups import select_with_key
from fleetlens.operators.rows import where_in
from fleetlens.operators.tasks import propagate_statuses, task_trees
from fleetlens.sources.snapshots import Draft
from fleetlens.sources.staging import stage
from fleetlens.streaming.runner import FILES_PER_BATCH, Once, StreamJob


def node_status_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate provisioning and deployment messages into each node's current state.

    Upserts ``nodes``. Messages that are malformed or reference an unknown node go to ``rejected_messages``.
    """
    job = StreamJob(spark, "node_status_stream", data_dir, out_dir, files_per_batch)

    def process_batch(messages_df: DataFrame, draft: Draft) -> None:
        draft.append(
            "rejected_messages",
            feedback.rejected_messages(messages_df, job.fleet.nodes, "node_id"),
        )
        aggregated_df = job.fold(
            draft, "node_writes", feedback.NODE_FOLD, feedback.node_writes(messages_df)
        )
        draft.upsert(
            "nodes",
            feedback.apply_node_writes(
                job.to_refresh("nodes", aggregated_df), aggregated_df
            ),
            ["id"],
        )

    job.run(
        feedback.node_messages(job.source("task_messages")),
        process_batch,
        Once(["seq"], "ts"),
    )
    state_df = select_with_key(
        job.stored.read("nodes"),
        "node_id",
        "status",
        "progress",
        "online",
        "error_type",
        "error_msg",
    )
    feedback_df = job.stored.read("node_writes").select("node_id", "applied")
    return state_df.join(feedback_df, "node_id", "left").fillna({"applied": 0})


def task_feedback_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge task responses into the task table and propagate subtask completion or failure to parent tasks.

    Upserts ``tasks``, recomputing only the task trees affected by a batch. Messages that are malformed or reference
    an unknown task go to ``rejected_messages``.
    """
    job = StreamJob(spark, "task_feedback_stream", data_dir, out_dir, files_per_batch)

    def process_batch(messages_df: DataFrame, draft: Draft) -> None:
        draft.append(
            "rejected_messages",
            feedback.rejected_messages(messages_df, job.fleet.tasks, "task_id"),
        )
        aggregated_df = job.fold(
            draft, "task_writes", feedback.TASK_FOLD, feedback.task_writes(messages_df)
        )
        tasks_df = (
            _load_affected_trees(job, draft, aggregated_df)
            if job.stored.parts("tasks")
            else job.fleet.tasks
        )
        # A later message can override a subtask's outcome, so recompute parent statuses from the reported values.
        reported_df = stage(
            apply_writes(tasks_df, draft.read("task_writes"), "task_id")
        )
        draft.upsert("tasks", propagate_statuses(reported_df), ["id"])

    job.run(
        feedback.task_messages(job.source("task_messages")),
        process_batch,
        Once(["seq"], "ts"),
    )
    state_df = select_with_key(
        job.stored.read("tasks"), "task_id", "status", "progress"
    )
    feedback_df = job.stored.read("task_writes").selectExpr(
        "task_id", "error_write.value AS error", "applied"
    )
    return state_df.join(feedback_df, "task_id", "left").fillna({"applied": 0})


def _load_affected_trees(
    job: StreamJob, draft: Draft, aggregated_df: DataFrame
) -> DataFrame:
    """Return all tasks in the trees affected by a batch, rebuilding ``task_trees`` if it lacks an affected task."""
    affected_ids_df = stage(job.to_refresh("tasks", aggregated_df).select("id"))
    trees_df = job.stored.read("task_trees")
    if (
        trees_df is None
        or not affected_ids_df.join(trees_df, "id", "left_anti").isEmpty()
    ):
        draft.replace("task_trees", task_trees(job.fleet.tasks))
        trees_df = draft.read("task_trees")
    members_df = where_in(
        trees_df, "tree", affected_ids_df.join(trees_df, "id").select("tree").distinct()
    )
    return where_in(job.fleet.tasks, "id", members_df.select("id"))


def notification_feed_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Build deduplicated ``notifications`` from node failures and return them with read state and unread counts."""
    job = StreamJob(
        spark, "notification_feed_stream", data_dir, out_dir, files_per_batch
    )

    def process_batch(failures_df: DataFrame, draft: Draft) -> None:
        notifications_df = feedback.known_failures(
            failures_df, job.fleet.tasks, job.fleet.nodes
        )
        job.fold(draft, "notifications", feedback.NOTIFICATION_FOLD, notifications_df)

    # No deduplication is needed: the aggregation takes a minimum, which duplicates cannot change.
    job.run(
        feedback.failure_notifications(
            feedback.node_messages(job.source("task_messages"))
        ),
        process_batch,
    )
    return feedback.notification_feed(
        job.stored.read("notifications"), job.fleet.api_requests
    )


def service_state_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the state of each cluster's services in ``service_states``, rolling back failed starts and stops."""
    job = StreamJob(spark, "service_state_stream", data_dir, out_dir, files_per_batch)

    def process_batch(events_df: DataFrame, draft: Draft) -> None:
        aggregated_df = job.fold(
            draft, "service_events", feedback.SERVICE_FOLD, events_df
        )
        draft.upsert(
            "service_states",
            feedback.service_states(aggregated_df, job.fleet.clusters),
            feedback.SERVICE_FOLD.keys,
        )

    job.run(
        feedback.service_events(job.source("tasks")), process_batch, Once(["id"], "ts")
    )
    return job.stored.read("service_states")
