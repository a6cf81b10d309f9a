"""Progress over time, based on when each task was first completed.

Completions are first deduplicated to one row per user and task. After the join to the curriculum
a user has no more rows than the course has tasks, so windows partitioned by user are safe.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import midnight, seconds_between
from cohortflow.operators.as_of import as_of_join
from cohortflow.operators.ordering import rank_within, ranked_quantile
from cohortflow.operators.skew import find_hot_keys
from cohortflow.storage import materialize

_SECONDS_PER_DAY = 86_400
_MAX_USER_ROWS_PER_TASK = 100_000


def first_completions(completions: DataFrame) -> DataFrame:
    """Return the completion count (``ticks``) and earliest completion time per user and task."""
    return completions.groupBy("user_id", "task_id").agg(
        F.count("*").alias("ticks"), F.min("timestamp_completed").alias("completed_at")
    )


def previous_milestone(completions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the tasks, in any project, that a user completed one milestone before their furthest."""
    return (
        first_completions(completions)
        .join(tasks.select("task_id", "project", "milestone_idx", "reach"), "task_id")
        .selectExpr(
            "*",
            "max_by(milestone_idx, reach) OVER (PARTITION BY user_id) AS reached_idx",
        )
        .filter("milestone_idx = bigint(reached_idx) - 1")
        .selectExpr(
            "user_id",
            "task_id",
            "project AS project_name",
            "milestone_idx",
            "ticks",
            "completed_at AS first_completed",
        )
    )


def monthly_progress(
    completions: DataFrame, tasks: DataFrame, as_of: date, months: int
) -> DataFrame:
    """Snapshot each user's task count and furthest task at the last ``months`` month starts."""
    if months < 1:
        raise ValueError(f"months must be at least 1, not {months}")
    last_cutoff = as_of.replace(day=1)
    over_clause = "OVER (PARTITION BY user_id ORDER BY counted_from)"
    return (
        first_completions(
            completions.filter(F.col("timestamp_completed") < midnight(last_cutoff))
        )
        .join(tasks.select("task_id", "reach"), "task_id")
        .selectExpr("*", "date_add(last_day(completed_at), 1) AS next_month")
        .withColumn(
            "counted_from",
            F.greatest("next_month", F.add_months(F.lit(last_cutoff), 1 - months)),
        )
        # Repartition by user so the monthly aggregation and running totals share one shuffle.
        .repartition("user_id")
        .groupBy("user_id", "counted_from")
        .agg(
            F.count("*").alias("tasks"),
            F.expr("count_if(next_month = counted_from) AS tasks_new"),
            F.max("reach").alias("reach"),
        )
        .selectExpr(
            "user_id",
            "counted_from",
            "tasks_new",
            f"sum(tasks) {over_clause} AS tasks_done",
            f"max(reach) {over_clause} AS reach",
            f"coalesce(add_months(lead(counted_from) {over_clause}, -1), DATE '{last_cutoff}') AS counted_to",
        )
        .join(tasks.select("reach", "task_id"), "reach")
        .withColumn(
            "idle_months",
            F.expr("int(round(months_between(counted_to, counted_from)))"),
        )
        .withColumn("later", F.expr("explode(sequence(0, idle_months))"))
        .selectExpr(
            "user_id",
            "add_months(counted_from, later) AS cutoff",
            "tasks_done",
            "IF(later = 0, tasks_new, 0) AS tasks_new",
            "task_id",
        )
    )


def time_per_milestone(
    completions: DataFrame, milestones: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Compute duration statistics per milestone over the users who completed all its tasks.

    A user's duration is the number of days from their first completed task to their last.
    """
    tasks_with_totals = tasks.selectExpr(
        "id AS task_id",
        "milestone_id",
        "count(*) OVER (PARTITION BY milestone_id) AS tasks",
    )
    duration_seconds = seconds_between(
        F.min("completed_at"), F.max("completed_at")
    ).cast("double")
    durations = (
        first_completions(completions.filter("timestamp_completed IS NOT NULL"))
        .join(tasks_with_totals, "task_id")
        .groupBy("milestone_id", "user_id")
        .agg(
            (duration_seconds / _SECONDS_PER_DAY).alias("days"),
            F.expr("count(*) = max(tasks) AS finished"),
        )
        .filter("finished")
        .drop("finished")
    )
    planned_durations = milestones.selectExpr(
        "id AS milestone_id", "duration AS planned_days"
    )
    duration_stats = (
        rank_within(
            materialize(durations, "spans"), ["milestone_id"], ["days", "user_id"]
        )
        .join(planned_durations, "milestone_id")
        .groupBy("milestone_id")
        .agg(
            F.count("*").alias("finishers"),
            ranked_quantile("days", 0.5).alias("median_days"),
            ranked_quantile("days", 0.9).alias("p90_days"),
            F.expr("count_if(days > planned_days) AS overran"),
        )
    )
    return planned_durations.join(duration_stats, "milestone_id", "left").selectExpr(
        "milestone_id",
        "planned_days",
        "coalesce(finishers, 0) AS finishers",
        "median_days",
        "p90_days",
        "nvl2(planned_days, coalesce(overran, 0), NULL) AS overran",
    )


def lessons_at_completion(
    completions: DataFrame, attempts: DataFrame, lessons: DataFrame
) -> DataFrame:
    """As-of join each first completion to the user's latest quiz submission at that time."""
    earliest_completions = first_completions(
        completions.filter("timestamp_completed IS NOT NULL")
    ).drop("ticks")
    submissions = attempts.select("user_id", "submitted_at", "quiz_id")
    event_user_ids = completions.select("user_id").union(attempts.select("user_id"))
    hot_keys = find_hot_keys(event_user_ids, ["user_id"], _MAX_USER_ROWS_PER_TASK)
    first_lessons = lessons.groupBy("quiz_id").agg(F.min("idx").alias("lesson_idx"))
    return (
        as_of_join(
            earliest_completions,
            submissions,
            "user_id",
            "completed_at",
            "submitted_at",
            hot_keys,
        )
        .join(first_lessons, "quiz_id", "left")
        .select(
            "user_id",
            "task_id",
            "completed_at",
            "quiz_id",
            "submitted_at",
            "lesson_idx",
        )
    )
