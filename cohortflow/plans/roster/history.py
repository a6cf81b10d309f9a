"""Point-in-time roster snapshots, reconstructed from the event logs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import date_array, midnight
from cohortflow.plans.roster.build import (
    LESSON_TABLES,
    MEMBER_TABLES,
    TASK_TABLES,
    with_last_lesson,
    with_task_progress,
)
from cohortflow.plans.roster.curriculum import rank_tasks
from cohortflow.plans.roster.members import has_started, select_members
from cohortflow.plans.roster.progress import get_latest_attempts
from cohortflow.settings import Settings
from cohortflow.sources.course import Course

_DAY_USER_KEY = ("as_of", "user_id")


def build_daily_rosters(
    course: Course,
    days: Sequence[date],
    settings: Settings,
    lessons: bool = True,
    last_is_live: bool = False,
) -> DataFrame:
    """Build one roster snapshot per day, keyed by ``as_of``, from the events before that day.

    Events with a null timestamp are always included. With ``last_is_live``, the last snapshot has
    no cutoff. Each log is scanned and aggregated once, and only the aggregated rows are exploded
    across the days.
    """
    first_day, last_day = min(days), max(days)

    def with_effective_date(events: DataFrame, time_col: str) -> DataFrame:
        if not last_is_live:
            events = events.filter(
                F.isnull(time_col) | (F.col(time_col) < midnight(last_day))
            )
        day_after = F.date_add(F.to_date(time_col), 1)
        return events.withColumn(
            "since", F.least(F.greatest(day_after, F.lit(first_day)), F.lit(last_day))
        )

    def explode_days(df: DataFrame) -> DataFrame:
        return df.withColumn("as_of", F.explode(date_array(days)))

    users, students, enrolments, completions, curriculum = course.tables(
        *MEMBER_TABLES, *TASK_TABLES
    )
    members = select_members(
        users, students, enrolments, replace(settings, as_of=last_day)
    )
    members = explode_days(members).filter(has_started(settings))

    tasks = rank_tasks(curriculum, settings.project_order)
    furthest_per_project = (
        with_effective_date(completions, "timestamp_completed")
        .join(tasks, "task_id")
        .groupBy("user_id", "since", "project_key")
        .agg(F.max_by("task_id", "reach").alias("task_id"))
        .drop("project_key")
    )
    completions_as_of = explode_days(furthest_per_project).filter("as_of >= since")
    rosters = with_task_progress(members, completions_as_of, tasks, _DAY_USER_KEY)
    if not lessons:
        return rosters

    attempts, lesson_table = course.tables(*LESSON_TABLES)
    latest_attempts = get_latest_attempts(
        with_effective_date(attempts, "landed_at"), ("user_id", "since")
    )
    attempts_as_of = explode_days(latest_attempts).filter("as_of >= since")
    return with_last_lesson(rosters, attempts_as_of, lesson_table, _DAY_USER_KEY)


def diff_rosters(rosters: DataFrame, old_date: date, new_date: date) -> DataFrame:
    """Return students who joined, or whose milestone, task or status changed, between snapshots."""
    progress = F.struct("milestone", "task", "progress_status")
    return (
        rosters.groupBy("user_id")
        .agg(
            F.max(F.when(F.col("as_of") == old_date, progress)).alias("old"),
            F.max(F.when(F.col("as_of") == new_date, progress)).alias("new"),
        )
        .filter("new IS NOT NULL AND NOT old <=> new")
        .selectExpr(
            "user_id",
            "IF(old IS NULL, 'joined', 'moved') AS change_kind",
            "old.milestone AS old_milestone",
            "new.milestone AS new_milestone",
            "old.task AS old_task",
            "new.task AS new_task",
            "old.progress_status AS old_status",
            "new.progress_status AS new_status",
        )
    )
