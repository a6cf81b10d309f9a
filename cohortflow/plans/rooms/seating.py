"""Divide the roster into groups, and the groups into numbered rooms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import map_lookup, or_placeholder
from cohortflow.operators.ordering import chunk_count, split_into_chunks
from cohortflow.plans.roster.build import build_roster
from cohortflow.settings import Settings
from cohortflow.sources.course import Course
from cohortflow.storage import materialize

ASSIGNMENT_COLUMNS = ("user_id", "project_name", "group_name", "room", "seat")
PROGRESS_COLUMNS = ("project_idx", "milestone_idx", "task_idx", "lesson_idx")
SEATING_INPUT_COLUMNS = ("user_id", "project_name", "start_date", *PROGRESS_COLUMNS)


def progress_sort_order() -> list[Column]:
    """Return sort keys for descending progress, nulls last, with ``user_id`` as the tiebreaker."""
    return [*(F.desc_nulls_last(name) for name in PROGRESS_COLUMNS), F.asc("user_id")]


def project_group(project_size_col: str, settings: Settings) -> Column:
    """Return ``project_name``, merging an undersized ``fold_from`` project into ``fold_into``."""
    should_merge = (F.col("project_name") == settings.fold_from) & (
        F.col(project_size_col) < settings.fold_below
    )
    return F.when(should_merge, settings.fold_into).otherwise(F.col("project_name"))


def cohort_group(settings: Settings) -> Column:
    """Return the alias for a ``start_date`` label, falling back to the label and then ``---``."""
    alias = map_lookup("start_date", settings.cohort_aliases)
    return or_placeholder(F.coalesce(alias, "start_date"))


def with_group_name(
    roster: DataFrame, settings: Settings, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``group_name``. Project merging is evaluated independently for each ``scope`` key."""
    if settings.grouping == "cohort":
        return roster.withColumn("group_name", cohort_group(settings))

    join_keys = [*scope, "project_name"]
    project_size_per_scope = (
        roster.filter(F.col("project_name") == settings.fold_from)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("project_size"))
    )
    return (
        roster.join(F.broadcast(project_size_per_scope), join_keys, "left")
        .withColumn("group_name", project_group("project_size", settings))
        .drop("project_size")
    )


def assign_rooms(
    roster: DataFrame,
    settings: Settings,
    carry: Sequence[str] = (),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Assign each student a ``group_name``, ``room`` and ``seat``.

    The result also includes ``user_id``, ``project_name``, the pass-through columns in ``carry``,
    and the ordering columns ``position`` (overall), ``rank_in_group``, ``room_in_group`` and
    ``group_size``. Room numbering restarts for each ``scope`` key.

    Materialize the roster first, since project merging and sorting each scan it.
    """
    chunked_roster = split_into_chunks(
        with_group_name(
            roster.selectExpr(*scope, *SEATING_INPUT_COLUMNS, *carry), settings, scope
        ),
        groups=["group_name"],
        order=progress_sort_order(),
        size=settings.seats,
        scope=scope,
    )
    return chunked_roster.selectExpr(
        *scope,
        "user_id",
        "project_name",
        *carry,
        "group_name",
        f"chunk - 1 + {settings.first_room} AS room",
        "place AS seat",
        "position",
        "rank_in_group",
        "chunk_in_group AS room_in_group",
        "group_size",
    )


def seat_students(
    course: Course, settings: Settings, carry: Sequence[str] = ()
) -> DataFrame:
    """Build the roster in a single pass over the event logs, then apply :func:`assign_rooms`."""
    roster = build_roster(course, settings).selectExpr(*SEATING_INPUT_COLUMNS, *carry)
    return assign_rooms(materialize(roster, "roster"), settings, carry)


def compute_group_sizes(
    members: DataFrame, settings: Settings, scope: Sequence[str] = ()
) -> DataFrame:
    """Count ``students`` and ``rooms`` per ``group_name`` without computing seat assignments."""
    by_cohort = settings.grouping == "cohort"
    group_name = (
        cohort_group(settings) if by_cohort else project_group("students", settings)
    )
    return (
        members.groupBy(*scope, "start_date" if by_cohort else "project_name")
        .agg(F.count("*").alias("students"))
        .groupBy(*scope, group_name.alias("group_name"))
        .agg(F.sum("students").alias("students"))
        .withColumn("rooms", chunk_count("students", settings.seats))
    )
