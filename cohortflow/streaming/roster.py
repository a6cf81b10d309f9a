"""Build the roster from live tables, reading one row per user instead of the full event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans.roster.build import (
    MEMBER_TABLES,
    with_last_lesson,
    with_task_progress,
)
from cohortflow.plans.roster.curriculum import rank_tasks
from cohortflow.plans.roster.members import select_members
from cohortflow.settings import Settings
from cohortflow.sources.course import Course
from cohortflow.streaming.tables import KeyedTable

LATEST_QUIZ_TABLE = "latest_quiz"
FURTHEST_TASK_TABLE = "furthest_task"

_READ_SCHEMAS = {
    LATEST_QUIZ_TABLE: "user_id bigint, quiz_id bigint, attempt_idx bigint, submitted_at timestamp_ntz",
    FURTHEST_TASK_TABLE: "user_id bigint, outer_tasks array<bigint>",
}


def build_live_roster(course: Course, live_dir: str, settings: Settings) -> DataFrame:
    """Return the same result as ``build_roster`` for the events streamed into ``live_dir``.

    The streams must have run with the same ``settings.project_order``.
    """
    attempts = _read(course.spark, live_dir, LATEST_QUIZ_TABLE)
    completions = _read(course.spark, live_dir, FURTHEST_TASK_TABLE).selectExpr(
        "user_id", "explode(outer_tasks) AS task_id"
    )
    *member_tables, curriculum, lessons = course.tables(
        *MEMBER_TABLES, "curriculum", "lessons"
    )
    members = select_members(*member_tables, settings)
    roster = with_task_progress(
        members, completions, rank_tasks(curriculum, settings.project_order)
    )
    return with_last_lesson(roster, attempts, lessons)


def _read(spark: SparkSession, live_dir: str, name: str) -> DataFrame:
    table = KeyedTable(
        spark, f"{live_dir}/{name}/table", _READ_SCHEMAS[name], ["user_id"]
    )
    if not table.exists():
        raise FileNotFoundError(f"no stream has written {name} to {live_dir}")
    return table.read()
