"""User activity metrics based on quiz opens and task completions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import midnight

ACTIVE_WINDOWS = (1, 7, 28)

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def build_activity_log(completions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Union completions and quiz attempts into events with ``user_id``, ``time``, ``is_quiz``."""
    return (
        completions.selectExpr(
            "user_id", "timestamp_completed AS time", "false AS is_quiz"
        )
        .union(attempts.selectExpr("user_id", "landed_at", "true"))
        .filter("user_id IS NOT NULL AND time IS NOT NULL")
    )


def find_inactive_students(
    students: DataFrame, events: DataFrame, as_of: date, idle_days: int
) -> DataFrame:
    """Return the students who have been inactive for at least ``idle_days`` before ``as_of``.

    Inactivity is measured from the student's last event or start date, whichever is later.
    """
    last_seen = (
        events.filter(F.col("time") < midnight(as_of))
        .groupBy("user_id")
        .agg(
            F.expr("max(time) FILTER (WHERE NOT is_quiz) AS last_task_at"),
            F.expr("max(time) FILTER (WHERE is_quiz) AS last_quiz_at"),
        )
    )
    last_active_date = F.to_date(
        F.greatest("last_task_at", "last_quiz_at", "start_date_iso")
    )
    return (
        students.join(last_seen, "user_id", "left")
        .withColumn("idle_days", F.datediff(F.lit(as_of), last_active_date))
        .filter(F.col("idle_days") >= idle_days)
        .select("user_id", "email", "last_task_at", "last_quiz_at", "idle_days")
    )


def weekly_retention(students: DataFrame, events: DataFrame) -> DataFrame:
    """Compute weekly retention per monthly cohort, counting weeks from each student's start."""
    start_dates = students.filter("start_date_iso IS NOT NULL").selectExpr(
        "user_id",
        "to_date(start_date_iso) AS start_day",
        "trunc(to_date(start_date_iso), 'month') AS start_month",
    )
    cohort_sizes = start_dates.groupBy("start_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_weeks_expr = """
        array_distinct(transform(
            filter(days, day -> day >= start_day), day -> int(datediff(day, start_day) DIV 7)
        ))
    """
    # collect_set is bounded by the number of calendar days, however many events a user has.
    return (
        events.groupBy("user_id")
        .agg(F.collect_set(F.to_date("time")).alias("days"))
        .join(start_dates, "user_id")
        .selectExpr("start_month", f"explode({active_weeks_expr}) AS week_no")
        .groupBy("start_month", "week_no")
        .agg(F.count("*").alias("active_students"))
        .join(cohort_sizes, "start_month")
        .selectExpr(
            "start_month",
            "week_no",
            "cohort_size",
            "active_students",
            "active_students / cohort_size AS retention",
        )
    )


def estimate_active_users(events: DataFrame) -> DataFrame:
    """For each day with activity, estimate distinct users over the trailing 1, 7 and 28 days.

    Events are aggregated into one HyperLogLog sketch per day, and longer windows merge them.
    """
    estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(users) FILTER (WHERE age < {days}))"
            f" AS active_{days}d"
        )
        for days in ACTIVE_WINDOWS
    ]
    return (
        events.groupBy(F.to_date("time").alias("day"))
        .agg(
            F.count("*").alias("activities"),
            F.hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("users"),
        )
        .selectExpr("*", f"explode(sequence(0, {max(ACTIVE_WINDOWS) - 1})) AS age")
        .groupBy(F.expr("date_add(day, age) AS day"))
        .agg(F.expr("max(activities) FILTER (WHERE age = 0) AS activities"), *estimates)
        .filter("activities IS NOT NULL")
    )
