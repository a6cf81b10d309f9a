"""Reduce the logs of ticks and quiz attempts to one row per user.

Both reductions are aggregates that combine before the shuffle, so a login that holds a large
share of a log sends one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_KEY = ("user_id",)


def get_furthest_tasks(
    ticks: DataFrame, tasks: DataFrame, by: Sequence[str] = USER_KEY
) -> DataFrame:
    """Each user's furthest ticked task among the ranked ``tasks``, whenever it was ticked.

    ``several_projects`` says the same as ``projects_touched > 1``, and a plan that selects only
    the former is spared the distinct count.
    """
    furthest = (
        ticks.join(tasks.select("task_id", "reach", "project_key"), "task_id")
        .groupBy(*by)
        .agg(
            F.max("reach").alias("reach"),
            F.count_distinct("project_key").alias("projects_touched"),
            F.expr("min(project_key) < max(project_key) AS several_projects"),
        )
    )
    described = tasks.selectExpr(
        "reach",
        "task_id",
        "project AS task_project",
        "project_idx",
        "milestone",
        "milestone_idx",
        "task",
        "task_idx",
    )
    return furthest.join(described, "reach").drop("reach")


def get_latest_attempts(attempts: DataFrame, by: Sequence[str] = USER_KEY) -> DataFrame:
    """Each user's latest quiz attempt. One that was never handed in is the latest of all."""
    latest = "max(struct(submitted_at IS NULL, submitted_at, attempt_idx, quiz_id)) AS latest"
    return (
        attempts.filter("user_id IS NOT NULL")
        .groupBy(*by)
        .agg(F.expr(latest))
        .selectExpr(*by, "latest.quiz_id", "latest.attempt_idx", "latest.submitted_at")
    )


def get_latest_lessons(
    attempts: DataFrame, lessons: DataFrame, by: Sequence[str] = USER_KEY
) -> DataFrame:
    """The latest attempts with their quiz's lesson: the earliest one if it has several."""
    first_lessons = (
        lessons.groupBy("quiz_id")
        .agg(F.expr("max(struct(idx IS NULL, -bigint(idx), name, idx)) AS lesson"))
        .selectExpr("quiz_id", "lesson.name AS lesson_name", "lesson.idx AS lesson_idx")
    )
    return get_latest_attempts(attempts, by).join(first_lessons, "quiz_id", "left")
