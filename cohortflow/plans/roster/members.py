"""Roster eligibility rules and exclusion reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.settings import Settings

PROFILE_COLUMNS = (
    "user_id",
    "first_name",
    "last_name",
    "preferred_name",
    "email",
    "slack_id",
    "start_date",
    "start_date_iso",
)

# Predicates for enrolled students, placeholder accounts and the no-cohort sentinel. The comparisons
# are null-safe, so a null last name or cohort label does not exclude a student.
IS_ENROLLED = "status <=> 'enrolled'"
_IS_PLACEHOLDER = "last_name <=> 'Student'"
_HAS_NO_COHORT = "start_date <=> 'None'"


def has_started(settings: Settings) -> Column:
    """Return a predicate for whether a student has started by the date in the ``as_of`` column."""
    comparison = "<=" if settings.include_starting_today else "<"
    return F.expr(f"start_date_iso {comparison} CAST(as_of AS timestamp_ntz)")


def select_eligible(
    users: DataFrame, students: DataFrame, settings: Settings
) -> DataFrame:
    """Return profiles of enrolled students who have started, with the run date in ``as_of``."""
    started_students = (
        students.filter(f"{IS_ENROLLED} AND NOT {_HAS_NO_COHORT}")
        .withColumn("as_of", F.lit(settings.as_of))
        .filter(has_started(settings))
    )
    valid_users = users.filter(f"NOT {_IS_PLACEHOLDER}")
    return valid_users.join(started_students, "user_id").selectExpr(
        "as_of", *PROFILE_COLUMNS
    )


def select_members(
    users: DataFrame,
    students: DataFrame,
    active_enrolments: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return eligible students who have an active project, with its ``project_name``."""
    eligible = select_eligible(users, students, settings)
    return eligible.join(_get_current_projects(active_enrolments), "user_id")


def explain_exclusions(
    users: DataFrame,
    students: DataFrame,
    active_enrolments: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the first reason why each account or student is excluded by :func:`select_members`."""
    started = has_started(settings)
    reason = (
        F.when(F.isnull("has_account"), "no_account")
        .when(F.isnull("is_student"), "not_a_student")
        .when(~F.expr(IS_ENROLLED), "not_enrolled")
        .when(F.isnull("start_date_iso"), "no_start")
        .when(~started & F.expr("to_date(start_date_iso) = as_of"), "starts_today")
        .when(~started, "starts_later")
        .when(F.expr(_IS_PLACEHOLDER), "placeholder")
        .when(F.expr(_HAS_NO_COHORT), "no_cohort")
        .when(F.isnull("project_name"), "no_active_project")
    )
    return (
        users.withColumn("has_account", F.lit(True))
        .join(students.withColumn("is_student", F.lit(True)), "user_id", "full")
        .join(_get_current_projects(active_enrolments), "user_id", "left")
        .withColumn("as_of", F.lit(settings.as_of))
        .select("user_id", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def _get_current_projects(active_enrolments: DataFrame) -> DataFrame:
    """Return one active project per user, taking the maximum name if there are several."""
    return (
        active_enrolments.filter("project_name IS NOT NULL")
        .groupBy("user_id")
        .agg(F.max("project_name").alias("project_name"))
    )
