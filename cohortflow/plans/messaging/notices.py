"""Weekday-specific notices and the room numbers they reference."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import map_lookup
from cohortflow.functions.times import date_array, day_label, epoch_seconds
from cohortflow.plans.rooms.seating import compute_group_sizes
from cohortflow.plans.roster.members import has_started, select_members
from cohortflow.settings import Settings

# Keyed by weekday, where Monday is 0.
NOTICES_BY_WEEKDAY = {1: "office_hours", 3: "code_room"}


def code_room(student_count: Column, settings: Settings) -> Column:
    """Return the number of the extra practice room, which may collide with an assigned room."""
    return F.floor(student_count / settings.seats) + 1


def plan_week(
    users: DataFrame,
    students: DataFrame,
    active_enrolments: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the student count, spare rooms, notice and previous date for each day of the week."""
    week_dates = date_array(settings.week)
    members = select_members(
        users, students, active_enrolments, replace(settings, as_of=settings.week[-1])
    )
    daily_members = members.withColumn("as_of", F.explode(week_dates)).filter(
        has_started(settings)
    )
    daily_totals = (
        compute_group_sizes(daily_members, settings, scope=["as_of"])
        .unionByName(
            users.sparkSession.tvf.explode(week_dates).toDF("as_of"),
            allowMissingColumns=True,
        )
        .groupBy(F.col("as_of").alias("day"))
        .agg(
            F.expr("coalesce(sum(students), 0) AS students"),
            F.expr("coalesce(sum(rooms), 0) AS rooms"),
        )
    )
    yesterday = F.date_sub("day", 1)
    return daily_totals.select(
        "day",
        "students",
        code_room(F.col("students"), settings).alias("code_room"),
        (F.col("rooms") + settings.first_room).alias("next_free_room"),
        map_lookup(F.weekday("day"), NOTICES_BY_WEEKDAY).alias("notice"),
        day_label(yesterday).alias("yesterday_label"),
        epoch_seconds(yesterday.cast("timestamp_ntz"))
        .cast("bigint")
        .alias("yesterday_epoch"),
    )
