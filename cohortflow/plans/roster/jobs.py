"""Jobs that build the roster, report exclusions and changes, and audit its inputs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans.roster.accounts import link_accounts
from cohortflow.plans.roster.audit import find_failing_rows, summarize_audit
from cohortflow.plans.roster.build import (
    LESSON_TABLES,
    MEMBER_TABLES,
    ROSTER_COLUMNS,
    TASK_TABLES,
    build_roster,
)
from cohortflow.plans.roster.curriculum import build_outline, rank_tasks
from cohortflow.plans.roster.history import diff_rosters, build_daily_rosters
from cohortflow.plans.roster.members import (
    PROFILE_COLUMNS,
    explain_exclusions,
    select_eligible,
)
from cohortflow.plans.roster.progress import get_furthest_tasks, get_latest_lessons
from cohortflow.settings import DEFAULTS, Settings
from cohortflow.sinks.tables import StoredTable
from cohortflow.sources.course import Source, open_course
from cohortflow.storage import output_path


def student_roster(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each active student with current project, last lesson, furthest task and status."""
    return build_roster(open_course(spark, source), settings).selectExpr(
        *ROSTER_COLUMNS
    )


def eligible_students(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the enrolled students who have started, excluding placeholder accounts."""
    users, students = open_course(spark, source).tables("users", "students")
    return select_eligible(users, students, settings).select(*PROFILE_COLUMNS)


def latest_quiz_lesson(spark: SparkSession, source: Source) -> DataFrame:
    """Find each user's latest quiz attempt and the lesson that it belongs to."""
    return get_latest_lessons(
        *open_course(spark, source).tables(*LESSON_TABLES)
    ).select(
        "user_id", "quiz_id", "attempt_idx", "submitted_at", "lesson_name", "lesson_idx"
    )


def furthest_task(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each user's furthest completed task in course order."""
    completions, curriculum = open_course(spark, source).tables(*TASK_TABLES)
    return get_furthest_tasks(
        completions, rank_tasks(curriculum, settings.project_order)
    ).select(
        "user_id",
        "task_id",
        "task_project",
        "project_idx",
        "milestone",
        "milestone_idx",
        "task",
        "task_idx",
        "projects_touched",
    )


def curriculum_outline(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten projects, milestones and tasks into one numbered outline with boundary flags."""
    return build_outline(open_course(spark, source).table("curriculum")).select(
        "task_id",
        "row_no",
        "project_id",
        "project",
        "milestone_id",
        "milestone",
        "milestone_idx",
        "milestone_duration",
        "task",
        "task_idx",
        "opens_milestone",
        "closes_milestone",
        "closes_project",
    )


def roster_exclusions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the accounts excluded from the roster, with the reason for each."""
    return explain_exclusions(
        *open_course(spark, source).tables(*MEMBER_TABLES), settings
    )


def roster_changes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    days_back: int = 7,
) -> DataFrame:
    """List students who joined the roster or whose progress changed since an earlier date."""
    if days_back < 1:
        raise ValueError(f"days_back must be at least 1, not {days_back}")
    days = (settings.as_of - timedelta(days=days_back), settings.as_of)
    course = open_course(spark, source)
    rosters = build_daily_rosters(
        course, days, settings, lessons=False, last_is_live=True
    )
    return diff_rosters(rosters, *days)


def linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts of the same person, linked transitively by shared emails or chat IDs."""
    return link_accounts(open_course(spark, source).table("users"))


def input_audit(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count the invalid rows in the roster's inputs and write them to ``input_quarantine``."""
    course = open_course(spark, source)
    quarantine = StoredTable(spark, output_path(spark, output_dir, "input_quarantine"))
    quarantine.replace(find_failing_rows(course))
    return summarize_audit(course, quarantine.read())
