"""Jobs that assign students to breakout rooms."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.ordering import add_row_numbers
from cohortflow.plans.attendance.meetings import SeatingHistory
from cohortflow.plans.rooms.members import (
    MEMBER_COLUMNS,
    NAME_COLUMNS,
    collect_room_members,
    with_roommates,
)
from cohortflow.plans.rooms.remix import remix_rooms
from cohortflow.plans.rooms.seating import (
    ASSIGNMENT_COLUMNS,
    SEATING_INPUT_COLUMNS,
    assign_rooms,
    compute_group_sizes,
    with_group_name,
    progress_sort_order,
    seat_students,
)
from cohortflow.plans.roster.build import MEMBER_TABLES, ROSTER_COLUMNS, build_roster
from cohortflow.plans.roster.history import build_daily_rosters
from cohortflow.plans.roster.members import select_members
from cohortflow.settings import DEFAULTS, Settings
from cohortflow.sinks.days import overwrite_day_partitions
from cohortflow.sources.course import Source, open_course
from cohortflow.storage import materialize, output_path


def roster_by_group(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    group: str | None = None,
) -> DataFrame:
    """Return the roster with group names, most advanced first, optionally filtered to ``group``."""
    roster = materialize(build_roster(open_course(spark, source), settings), "roster")
    labelled_roster = with_group_name(roster, settings).select(
        "group_name", *ROSTER_COLUMNS
    )
    if group is not None:
        labelled_roster = labelled_roster.filter(F.col("group_name") == group)
    return add_row_numbers(labelled_roster, progress_sort_order())


def distinct_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the session's student and room counts per group, without scanning the event logs."""
    members = select_members(
        *open_course(spark, source).tables(*MEMBER_TABLES), settings
    )
    return compute_group_sizes(members, settings)


def room_assignments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each active student a room and seat, grouping students with similar progress."""
    course = open_course(spark, source)
    return seat_students(course, settings).select(*ASSIGNMENT_COLUMNS)


def room_assignments_by_cohort(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each active student a room and seat, grouping by cohort instead of project."""
    return room_assignments(spark, source, replace(settings, grouping="cohort"))


def room_members(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one JSON record per room to ``room_members``, for the tool that opens the rooms.

    Returns a flat summary of what was written, with lists joined by ``|``.
    """
    course = open_course(spark, source)
    rooms = collect_room_members(seat_students(course, settings, carry=MEMBER_COLUMNS))
    path = output_path(spark, output_dir, "room_members")
    rooms.write.json(path, mode="overwrite", ignoreNullFields=False)
    return spark.read.json(path, rooms.schema).selectExpr(
        "room",
        "group_name",
        "bigint(size(members)) AS members",
        "array_join(CAST(members.user_id AS array<string>), '|') AS user_ids",
        "array_join(transform(members, m -> m.first_name || ' ' || m.last_name), '|') AS names",
        "array_join(members.project_name, '|') AS projects",
    )


def roommate_phrases(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each student's display name and a formatted list of their roommates."""
    course = open_course(spark, source)
    return with_roommates(seat_students(course, settings, carry=NAME_COLUMNS)).select(
        "user_id", "room", "display_name", "roommate_count", "roommates"
    )


def room_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill ``rooms`` for past sessions using point-in-time progress.

    Other date partitions are unchanged. The range defaults to Monday to Thursday of last week.
    """
    first_day = first_day or settings.week[0] - timedelta(weeks=1)
    last_day = last_day or first_day + timedelta(days=3)
    if last_day < first_day:
        raise ValueError(f"the range {first_day} to {last_day} holds no day")
    days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]

    rosters = build_daily_rosters(open_course(spark, source), days, settings)
    rosters = materialize(rosters.select("as_of", *SEATING_INPUT_COLUMNS), "rosters")
    seats = assign_rooms(rosters, settings, scope=["as_of"]).select(
        "as_of", *ASSIGNMENT_COLUMNS
    )
    stored_seats = overwrite_day_partitions(
        seats, output_path(spark, output_dir, "rooms"), days
    )
    return stored_seats.select("as_of", "user_id", "group_name", "room", "seat")


def fresh_room_mix(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    band_rooms: int = 3,
) -> DataFrame:
    """Reassign students among rooms with similar progress to reduce repeat pairings."""
    course = open_course(spark, source)
    seats = seat_students(course, settings, carry=["email"])
    past_checklists = course.table("filled_checklists").filter(
        F.col("session_date") < settings.as_of
    )
    return remix_rooms(seats, SeatingHistory(past_checklists), band_rooms)
