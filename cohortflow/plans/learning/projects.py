"""Progress within projects. ``steps`` is the curriculum as numbered by ``project_steps``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.skew import ROWS_PER_TASK, salted_join
from cohortflow.storage import materialize

_ENROLMENT_KEYS = ["user_id", "project_id"]


def get_enrolled_completions(
    ticks: DataFrame,
    user_projects: DataFrame,
    curriculum: DataFrame,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """The ticks of tasks in projects that their user was ever enrolled in, with their names.

    Every tick is returned, so none can be combined early. A busy user's are spread over tasks.
    """
    enrolments = materialize(
        user_projects.select(*_ENROLMENT_KEYS).distinct(), "enrolments"
    )
    tasks = materialize(curriculum, "curriculum")
    named = salted_join(ticks, tasks, ["task_id"], "inner", rows_per_task)
    return salted_join(
        named, enrolments, _ENROLMENT_KEYS, "left_semi", rows_per_task
    ).selectExpr(
        "user_id",
        "task_id",
        "project AS project_name",
        "milestone",
        "milestone_idx",
        "task",
        "task_idx",
        "timestamp_completed",
        "verified",
    )


def next_steps(
    ticks: DataFrame, user_projects: DataFrame, steps: DataFrame
) -> DataFrame:
    """For each active enrolment: the last task done, the one after it and the ``stage``."""
    done = ticks.join(steps, "task_id").selectExpr(
        *_ENROLMENT_KEYS, "step_no", "false AS active"
    )
    positions = (
        done.union(
            user_projects.filter("active").selectExpr(*_ENROLMENT_KEYS, "0", "true")
        )
        .groupBy(*_ENROLMENT_KEYS)
        .agg(F.max("step_no").alias("step_no"), F.bool_or("active").alias("active"))
        .filter("active")
    )
    last = steps.selectExpr(
        "project_id",
        "step_no",
        "task_id AS last_task_id",
        "milestone_id AS last_milestone",
    )
    following = steps.selectExpr(
        "project_id",
        "step_no - 1 AS step_no",
        "task_id AS next_task_id",
        "milestone_id AS next_milestone",
    )
    stage = """
        CASE
            WHEN last_task_id IS NULL THEN 'not_started'
            WHEN next_task_id IS NULL THEN 'project_finished'
            WHEN last_milestone = next_milestone THEN 'same_milestone'
            ELSE 'next_milestone'
        END AS stage
    """
    return (
        positions.join(last, ["project_id", "step_no"], "left")
        .join(following, ["project_id", "step_no"], "left")
        .filter("last_task_id IS NOT NULL OR next_task_id IS NOT NULL")
        .selectExpr(*_ENROLMENT_KEYS, "last_task_id", "next_task_id", stage)
    )


def progress_per_enrolment(
    ticks: DataFrame, user_projects: DataFrame, projects: DataFrame, steps: DataFrame
) -> DataFrame:
    """For each enrolment in an existing project: its tasks done, verified and skipped."""
    done = (
        _build_step_bitmaps(ticks, steps)
        .groupBy(*_ENROLMENT_KEYS)
        .agg(
            F.sum(F.bit_count("done")).alias("tasks_done"),
            F.sum(F.bit_count("verified")).alias("tasks_verified"),
            F.expr("max(last_step) - sum(bit_count(done)) AS tasks_skipped"),
        )
    )
    sizes = steps.filter("step_no = 1").select("project_id", "tasks_total")
    counts = ["tasks_total", "tasks_done", "tasks_verified", "tasks_skipped"]
    return (
        user_projects.join(
            projects.selectExpr("id AS project_id"), "project_id", "left_semi"
        )
        .groupBy(*_ENROLMENT_KEYS)
        .agg(F.expr("bool_or(active IS TRUE) AS is_active"))
        .join(done, _ENROLMENT_KEYS, "left")
        .join(sizes, "project_id", "left")
        .fillna(0, counts)
        .selectExpr(
            *_ENROLMENT_KEYS,
            "is_active",
            *counts,
            "try_divide(tasks_done, tasks_total) AS share_done",
        )
    )


def compute_task_funnel(ticks: DataFrame, steps: DataFrame) -> DataFrame:
    """For each task: the users who ``completed`` it, ``stopped_here`` and ``reached`` it."""
    users_per_pattern = (
        _build_step_bitmaps(ticks, steps)
        .withColumn(
            "last_step", F.max("last_step").over(Window.partitionBy(*_ENROLMENT_KEYS))
        )
        .groupBy("project_id", "word", "done", "last_step")
        .agg(F.count("*").alias("users"))
    )
    counts = (
        users_per_pattern.withColumn("bit", F.expr("explode(sequence(0, 63))"))
        .filter("bit_get(done, bit) = 1")
        .withColumn("step_no", F.expr("word * 64 + bit"))
        .groupBy("project_id", "step_no")
        .agg(
            F.sum("users").alias("completed"),
            F.expr("sum(IF(step_no = last_step, users, 0)) AS stopped_here"),
        )
    )
    return (
        steps.join(counts, ["project_id", "step_no"], "left")
        .fillna(0, ["completed", "stopped_here"])
        .selectExpr(
            "task_id",
            "project_id",
            "step_no",
            "completed",
            "stopped_here",
            "sum(stopped_here) OVER (PARTITION BY project_id ORDER BY step_no DESC) AS reached",
        )
    )


def _build_step_bitmaps(ticks: DataFrame, steps: DataFrame) -> DataFrame:
    """The steps that each user has ``done`` and had ``verified``, as bits, 64 steps to a ``word``.

    Setting a bit twice changes nothing, so repeats vanish without a shuffle of one row per task.
    """
    return (
        ticks.join(steps, "task_id")
        .selectExpr("*", "step_no DIV 64 AS word", "shiftleft(1L, step_no % 64) AS bit")
        .groupBy(*_ENROLMENT_KEYS, "word")
        .agg(
            F.bit_or("bit").alias("done"),
            F.expr("bit_or(IF(verified, bit, 0)) AS verified"),
            F.max("step_no").alias("last_step"),
        )
    )
