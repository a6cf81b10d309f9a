"""Jobs that process the filled checklists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans.attendance.circles import find_circles
from cohortflow.plans.attendance.meetings import SeatingHistory
from cohortflow.plans.attendance.presence import (
    attendance_per_person,
    coverage_per_evening,
    reconcile_task_completions,
)
from cohortflow.sources.course import Source, open_course


def attendance_record(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each person's attendance rate and absence streaks over sessions that list them."""
    return attendance_per_person(open_course(spark, source).table("filled_checklists"))


def instructor_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per session, the rooms with no instructor visit and the people who sat alone."""
    return coverage_per_evening(open_course(spark, source).table("filled_checklists"))


def tick_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each updated-their-tasks checkbox with that week's recorded task completions."""
    course = open_course(spark, source)
    return reconcile_task_completions(
        *course.tables("filled_checklists", "users", "project_tasks_complete")
    )


def repeat_roommates(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of people assigned to the same room in at least two sessions."""
    history = SeatingHistory(open_course(spark, source).table("filled_checklists"))
    return history.repeated_pairs().drop("evenings_in_crowds")


def study_circles(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of people connected by having worked together in at least two sessions."""
    return find_circles(open_course(spark, source).table("filled_checklists"))
