"""Analytics jobs over the task completion and quiz attempt logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans.learning import activity, projects, quizzes, timeline
from cohortflow.plans.roster.curriculum import number_project_steps, rank_tasks
from cohortflow.plans.roster.members import select_eligible
from cohortflow.settings import DEFAULTS, Settings
from cohortflow.sources.course import Source, open_course

_COMPLETIONS_TABLE = "project_tasks_complete"
_ATTEMPTS_TABLE = "quiz_scores"


def assigned_task_completions(spark: SparkSession, source: Source) -> DataFrame:
    """List each user's completions of assigned tasks, enriched with names from the curriculum."""
    course = open_course(spark, source)
    return projects.get_enrolled_completions(
        *course.tables(_COMPLETIONS_TABLE, "user_projects", "curriculum")
    )


def next_task(spark: SparkSession, source: Source) -> DataFrame:
    """Return the next task for each active enrolment and whether it starts a new milestone."""
    course = open_course(spark, source)
    completions, enrolments, curriculum = course.tables(
        _COMPLETIONS_TABLE, "user_projects", "curriculum"
    )
    return projects.next_steps(
        completions, enrolments, number_project_steps(curriculum)
    )


def enrolment_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Count the completed, verified and skipped tasks of each enrolment."""
    course = open_course(spark, source)
    *tables, curriculum = course.tables(
        _COMPLETIONS_TABLE, "user_projects", "projects", "curriculum"
    )
    return projects.progress_per_enrolment(*tables, number_project_steps(curriculum))


def task_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count how many users reach each task of a project and where they drop off."""
    completions, curriculum = open_course(spark, source).tables(
        _COMPLETIONS_TABLE, "curriculum"
    )
    return projects.compute_task_funnel(completions, number_project_steps(curriculum))


def previous_milestone_completions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the tasks each user completed in the milestone before their furthest one."""
    completions, curriculum = open_course(spark, source).tables(
        _COMPLETIONS_TABLE, "curriculum"
    )
    return timeline.previous_milestone(
        completions, rank_tasks(curriculum, settings.project_order)
    )


def progress_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, months: int = 12
) -> DataFrame:
    """Backfill month-start snapshots of each user's progress, up to the ``as_of`` month."""
    completions, curriculum = open_course(spark, source).tables(
        _COMPLETIONS_TABLE, "curriculum"
    )
    tasks = rank_tasks(curriculum, settings.project_order)
    return timeline.monthly_progress(completions, tasks, settings.as_of, months)


def milestone_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the actual and planned duration of each milestone."""
    course = open_course(spark, source)
    completions, milestones, tasks = course.tables(
        _COMPLETIONS_TABLE, "project_milestones", "project_tasks"
    )
    return timeline.time_per_milestone(completions, milestones, tasks)


def lesson_at_completion(spark: SparkSession, source: Source) -> DataFrame:
    """Find which lesson users were on when they completed each task."""
    course = open_course(spark, source)
    return timeline.lessons_at_completion(
        *course.tables(_COMPLETIONS_TABLE, _ATTEMPTS_TABLE, "lessons")
    )


def quiz_profile(
    spark: SparkSession, source: Source, pass_share: float = 0.75
) -> DataFrame:
    """Recompute each user's average quiz score and pass rate."""
    return quizzes.profile_per_user(
        open_course(spark, source).table(_ATTEMPTS_TABLE), pass_share
    )


def lesson_difficulty(spark: SparkSession, source: Source) -> DataFrame:
    """Measure lesson difficulty from first-attempt quiz scores and retries."""
    return quizzes.difficulty_per_lesson(
        *open_course(spark, source).tables(_ATTEMPTS_TABLE, "lessons")
    )


def approx_quiz_times(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile duration of each quiz."""
    return quizzes.time_per_quiz(open_course(spark, source).table(_ATTEMPTS_TABLE))


def stalled_students(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    idle_days: int = 14,
) -> DataFrame:
    """List enrolled students inactive for at least ``idle_days``, so that staff can reach out."""
    course = open_course(spark, source)
    users, students, *logs = course.tables(
        "users", "students", _COMPLETIONS_TABLE, _ATTEMPTS_TABLE
    )
    eligible = select_eligible(users, students, settings)
    return activity.find_inactive_students(
        eligible, activity.build_activity_log(*logs), settings.as_of, idle_days
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention for each monthly cohort of students."""
    students, *logs = open_course(spark, source).tables(
        "students", _COMPLETIONS_TABLE, _ATTEMPTS_TABLE
    )
    return activity.weekly_retention(students, activity.build_activity_log(*logs))


def approx_active_learners(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily, weekly and 28-day active learners across quizzes and tasks."""
    logs = open_course(spark, source).tables(_COMPLETIONS_TABLE, _ATTEMPTS_TABLE)
    return activity.estimate_active_users(activity.build_activity_log(*logs))
