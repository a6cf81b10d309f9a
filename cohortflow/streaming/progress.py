"""Streaming progress from task completions. Task sets in state are bounded by curriculum size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.plans.roster.curriculum import TASK_SORT_COLUMNS, project_rank
from cohortflow.storage import materialize

# To limit skew, completions are deduplicated within this many salt buckets, then globally.
_NUM_SALT_BUCKETS = 32


def track_furthest_tasks(
    completions: DataFrame, curriculum: DataFrame, project_order: Sequence[str]
) -> DataFrame:
    """Track the furthest task and distinct task count for each user with a task completion.

    ``outer_tasks`` holds the boundary tasks, which yield the same user status as the full history.
    State stores each task's sort keys rather than its rank, so it stays valid when tasks are added.
    """
    sort_keys = ", ".join(
        f"{name} IS NULL, {name}" for name in ("project_idx", *TASK_SORT_COLUMNS)
    )
    task_positions = curriculum.withColumn(
        "project_idx", project_rank(project_order)
    ).selectExpr("task_id", f"struct({sort_keys}) AS place")
    return (
        completions.join(materialize(task_positions, "task-places"), "task_id")
        .groupBy("user_id")
        .agg(
            F.min("place").alias("earliest"),
            F.max("place").alias("furthest"),
            F.expr("max(IF(place.project IS NULL, NULL, place)) AS furthest_named"),
            F.collect_set("task_id").alias("done"),
        )
        .selectExpr(
            "user_id",
            "furthest.task_id",
            "furthest.project_idx",
            "furthest.milestone_idx",
            "furthest.task_idx",
            "bigint(size(done)) AS tasks_done",
            "array(earliest.task_id, furthest_named.task_id, furthest.task_id) AS outer_tasks",
        )
    )


def detect_finished_milestones(
    completions: DataFrame, milestones: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Emit each (user, milestone) once, in the micro-batch that completes its last remaining task.

    Completions are deduplicated before aggregation, so a finished milestone is never re-emitted.
    """
    distinct_completions = (
        completions.selectExpr(
            "user_id", "task_id", f"spark_partition_id() % {_NUM_SALT_BUCKETS} AS salt"
        )
        .dropDuplicates()
        .drop("salt")
        .dropDuplicates()
    )
    milestone_tasks = (
        tasks.selectExpr("id AS task_id", "milestone_id")
        .join(milestones.selectExpr("id AS milestone_id", "project_id"), "milestone_id")
        .selectExpr("*", "count(*) OVER (PARTITION BY milestone_id) AS tasks")
    )
    return (
        distinct_completions.join(
            materialize(milestone_tasks, "milestone-goals"), "task_id"
        )
        .groupBy("user_id", "milestone_id")
        .agg(
            F.max("project_id").alias("project_id"),
            F.max("tasks").alias("tasks"),
            F.collect_set("task_id").alias("done"),
        )
        .filter("size(done) >= tasks")
        .drop("done")
    )
