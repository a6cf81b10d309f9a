"""Room membership. Room size is bounded, so members can safely be collected into arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import (
    display_name,
    or_placeholder,
    printed_name,
    format_natural_list,
)

NAME_COLUMNS = ("first_name", "preferred_name")
MEMBER_COLUMNS = (
    *NAME_COLUMNS,
    "last_name",
    "slack_id",
    "email",
    "lesson_name",
    "milestone",
    "task",
)


def collect_room_members(seats: DataFrame) -> DataFrame:
    """Return one row per room, with ``members`` as an array of structs sorted by seat."""
    member = F.struct(
        "seat",
        "user_id",
        *(
            printed_name(name).alias(name)
            for name in ("first_name", "last_name", "preferred_name")
        ),
        "slack_id",
        "email",
        or_placeholder("lesson_name").alias("lesson"),
        or_placeholder("milestone").alias("milestone"),
        or_placeholder("task").alias("task"),
        "project_name",
    )
    return seats.groupBy("room", "group_name").agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )


def with_roommates(seats: DataFrame) -> DataFrame:
    """Add each student's ``display_name``, ``roommate_count`` and formatted ``roommates`` list."""
    roommate_names_expr = """
        filter(
            sort_array(collect_list(struct(seat, display_name)) OVER (PARTITION BY room)),
            other -> other.seat <> seat
        ).display_name
    """
    return (
        seats.withColumn("display_name", display_name("preferred_name", "first_name"))
        .withColumn("others", F.expr(roommate_names_expr))
        .withColumns(
            {
                "roommate_count": F.expr("bigint(size(others))"),
                "roommates": format_natural_list("others"),
            }
        )
        .drop("others")
    )
