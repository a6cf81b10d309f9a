"""Attendance metrics, instructor coverage and reconciliation of reported task updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import email_key
from cohortflow.operators.skew import salted_join
from cohortflow.storage import materialize


def filter_lines_with_email(checklists: DataFrame) -> DataFrame:
    """Normalize ``email`` and drop the checklist rows that have none."""
    return checklists.withColumn("email", email_key("email")).filter(
        "email IS NOT NULL"
    )


def attendance_per_person_evening(checklists: DataFrame) -> DataFrame:
    """Return one row per person and evening, with a ``came`` attendance flag.

    The row count per person is bounded by the number of session dates.
    """
    return (
        filter_lines_with_email(checklists)
        .groupBy("email", "session_date")
        .agg(F.expr("bool_or(is_here IS TRUE) AS came"))
    )


def attendance_per_person(checklists: DataFrame) -> DataFrame:
    """Compute each person's attendance rate and their longest and current absence streaks."""
    over_clause = "OVER (PARTITION BY email ORDER BY session_date)"
    return (
        attendance_per_person_evening(checklists)
        .selectExpr("*", f"count(*) {over_clause} AS evening_no")
        .selectExpr(
            "*", f"evening_no - max(IF(came, evening_no, 0)) {over_clause} AS absence"
        )
        .groupBy("email")
        .agg(
            F.count("*").alias("evenings_listed"),
            F.count_if("came").alias("evenings_present"),
            F.expr("count_if(came) / count(*) AS attendance_rate"),
            F.max("absence").alias("longest_absence"),
            F.max_by("absence", "evening_no").alias("current_absence"),
            F.expr("max(IF(came, session_date, NULL)) AS last_present"),
        )
    )


def coverage_per_evening(checklists: DataFrame) -> DataFrame:
    """Count attendees and occupied, single-occupant and unvisited rooms per evening."""
    flag_columns = ("is_here", "seen_instructor")
    room_counts = (
        checklists.select("session_date", "sheet_row", "breakout_room", *flag_columns)
        .distinct()
        .groupBy("session_date", "breakout_room")
        .agg(
            F.count_if("is_here").alias("here"),
            F.expr("count_if(is_here AND seen_instructor) AS seen"),
        )
    )
    return room_counts.groupBy("session_date").agg(
        F.expr("sum(here) AS present"),
        F.expr("sum(here - seen) AS present_unseen"),
        F.expr("count(breakout_room) AS rooms"),
        F.expr("count(breakout_room) FILTER (WHERE here > 0) AS rooms_occupied"),
        F.expr("count(breakout_room) FILTER (WHERE here = 1) AS rooms_alone"),
        F.expr(
            "count(breakout_room) FILTER (WHERE here > 0 AND seen = 0) AS rooms_unvisited"
        ),
    )


def reconcile_task_completions(
    checklists: DataFrame,
    users: DataFrame,
    completions: DataFrame,
    window_days: int = 7,
) -> DataFrame:
    """Count tasks completed in the lookback window for each checklist row that reports updates.

    The window covers the ``window_days`` days ending on the session date. Tasks are aggregated by
    email and session date before the join, which avoids fan-out when several checklist rows and
    accounts share an email.
    """
    reported_updates = materialize(
        checklists.filter("updated_tasks")
        .select("session_date", "sheet_row", email_key("email").alias("email"))
        .distinct(),
        "claims",
    )
    window_dates = materialize(
        reported_updates.select("session_date")
        .distinct()
        .selectExpr(
            "session_date",
            f"explode(sequence(date_sub(session_date, {window_days - 1}), session_date)) AS day",
        ),
        "days-counted",
    )
    accounts = users.select("user_id", email_key("email").alias("email")).filter(
        "email IS NOT NULL"
    )
    accounts_per_email = accounts.groupBy("email").agg(F.count("*").alias("accounts"))
    tasks_per_email = (
        completions.selectExpr(
            "user_id", "task_id", "to_date(timestamp_completed) AS day"
        )
        .join(window_dates, "day", "left_semi")
        .distinct()
        .join(accounts, "user_id")
        .join(window_dates, "day")
        .groupBy("email", "session_date")
        .agg(F.count_distinct("task_id").alias("tasks_ticked"))
    )
    with_accounts = salted_join(
        reported_updates, materialize(accounts_per_email, "accounts"), ["email"], "left"
    )
    task_counts = materialize(tasks_per_email, "tasks-ticked")
    return salted_join(
        with_accounts, task_counts, ["email", "session_date"], "left"
    ).selectExpr(
        "session_date",
        "sheet_row",
        "coalesce(accounts, 0) AS accounts",
        "coalesce(tasks_ticked, 0) AS tasks_ticked",
        "CASE WHEN accounts IS NULL THEN 'no_account' WHEN tasks_ticked > 0 THEN 'confirmed'"
        " ELSE 'unconfirmed' END AS verdict",
    )
