"""Room assignment announcements for groups and briefings for their instructors.

Group size is unbounded, so a group's text is kept as numbered lines and never concatenated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import (
    fill_template,
    or_placeholder,
    pick_phrase,
    printed_name,
)
from cohortflow.settings import Settings

ANNOUNCEMENT_INPUTS = ("first_name", "last_name")
BRIEFING_INPUTS = (*ANNOUNCEMENT_INPUTS, "lesson_name")

# Line templates for the rooms section.
ROOM_LINE = "- Room {room}"
MEMBER_LINE = "\t- {first} {last}"
BRIEFING_LINE = "\t- {first} {last}. Lesson: {lesson}"


def announcement_lines(assignments: DataFrame) -> DataFrame:
    """Build each group's rooms section: a line per room and per member, numbered by ``line_no``."""
    # Offset the student's rank by the number of room headings that precede their line.
    line_no = F.expr("rank_in_group + room_in_group")
    heading = F.struct(
        (line_no - 1).alias("line_no"),
        F.lit(None).cast("bigint").alias("user_id"),
        fill_template(ROOM_LINE, room=F.col("room")).alias("line"),
    )
    member = F.struct(
        line_no.alias("line_no"),
        "user_id",
        fill_template(MEMBER_LINE, **_name_fields()).alias("line"),
    )
    lines = F.when(F.col("seat") == 1, F.array(heading, member)).otherwise(
        F.array(member)
    )
    return assignments.select("group_name", "room", F.inline(lines)).select(
        "group_name", "line_no", "room", "user_id", "line"
    )


def briefing_blocks(assignments: DataFrame) -> DataFrame:
    """Build one text ``block`` per room, listing its members and the lesson each last reached."""
    line = fill_template(
        BRIEFING_LINE, **_name_fields(), lesson=or_placeholder("lesson_name")
    )
    lines = F.sort_array(F.collect_list(F.struct("seat", line.alias("line"))))["line"]
    return assignments.groupBy("room", "group_name").agg(
        F.count("*").alias("members"),
        F.concat_ws("\n", fill_template(ROOM_LINE, room=F.col("room")), lines).alias(
            "block"
        ),
    )


def prepend_header_lines(
    lines: DataFrame, agenda: str, settings: Settings
) -> DataFrame:
    """Prepend a greeting, the agenda and the rooms heading to each group's lines."""
    greetings = [F.lit(greeting) for greeting in settings.wording.group_greetings]
    greeting = pick_phrase(
        greetings, "group_name", F.lit(settings.as_of), F.lit("greeting")
    )
    headers = lines.groupBy("group_name").agg(
        (F.min("line_no") - 1).alias("line_no"),
        F.concat(
            greeting, F.lit(f"\n\n{agenda}{settings.wording.rooms_heading}")
        ).alias("line"),
    )
    return headers.union(lines.select("group_name", "line_no", "line"))


def _name_fields() -> dict[str, Column]:
    return {"first": printed_name("first_name"), "last": printed_name("last_name")}
