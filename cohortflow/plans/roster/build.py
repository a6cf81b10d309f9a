"""Build the roster: one row per active student, with project, task, lesson and status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.plans.roster.curriculum import rank_tasks
from cohortflow.plans.roster.members import PROFILE_COLUMNS, select_members
from cohortflow.plans.roster.progress import (
    USER_KEY,
    get_furthest_tasks,
    get_latest_lessons,
)
from cohortflow.settings import Settings
from cohortflow.sources.course import Course

MEMBER_TABLES = ("users", "students", "active_enrolments")
TASK_TABLES = ("project_tasks_complete", "curriculum")
LESSON_TABLES = ("quiz_scores", "lessons")

_LESSON_COLUMNS = ("lesson_name", "lesson_idx")
_TASK_COLUMNS = ("project_idx", "milestone", "milestone_idx", "task", "task_idx")
ROSTER_COLUMNS = (
    *PROFILE_COLUMNS,
    "project_name",
    *_LESSON_COLUMNS,
    *_TASK_COLUMNS,
    "progress_status",
)

# Progress statuses in order of precedence. closes_milestone is null when the current project has
# no task with a matching name.
_PROGRESS_STATUS = """
    CASE
        WHEN start_date_iso = CAST(as_of AS timestamp_ntz) THEN 'Starts Today'
        WHEN task IS NULL THEN 'No task completed'
        WHEN closes_milestone THEN 'Milestone Finished'
        WHEN milestone_idx = 0 AND several_projects THEN 'Second Project'
        WHEN milestone_idx = 0 THEN 'First Project, First Milestone'
        WHEN closes_milestone IS NULL THEN 'Not Ticked'
        ELSE 'This Milestone'
    END AS progress_status
"""


def build_roster(course: Course, settings: Settings, lessons: bool = True) -> DataFrame:
    """Build the roster for ``settings.as_of``. The quiz log is only read if ``lessons`` is true."""
    users, students, enrolments, completions, curriculum, *lesson_tables = (
        course.tables(*MEMBER_TABLES, *TASK_TABLES, *(LESSON_TABLES if lessons else ()))
    )
    members = select_members(users, students, enrolments, settings)
    roster = with_task_progress(
        members, completions, rank_tasks(curriculum, settings.project_order)
    )
    return with_last_lesson(roster, *lesson_tables) if lessons else roster


def with_task_progress(
    members: DataFrame,
    completions: DataFrame,
    tasks: DataFrame,
    key_cols: Sequence[str] = USER_KEY,
) -> DataFrame:
    """Add each member's furthest completed task and progress status on their current project.

    The furthest task may belong to another project; it is matched to the current one by task name.
    """
    task_lookup = tasks.groupBy(F.col("project").alias("project_name"), "task").agg(
        F.bool_or("closes_milestone").alias("closes_milestone")
    )
    return (
        members.join(
            get_furthest_tasks(completions, tasks, key_cols), list(key_cols), "left"
        )
        .join(task_lookup, ["project_name", "task"], "left")
        .selectExpr(*members.columns, *_TASK_COLUMNS, _PROGRESS_STATUS)
    )


def with_last_lesson(
    members: DataFrame,
    attempts: DataFrame,
    lessons: DataFrame,
    key_cols: Sequence[str] = USER_KEY,
) -> DataFrame:
    """Add the lesson of each member's latest quiz attempt."""
    latest_lessons = get_latest_lessons(attempts, lessons, key_cols).selectExpr(
        *key_cols, *_LESSON_COLUMNS
    )
    return members.join(latest_lessons, list(key_cols), "left")
