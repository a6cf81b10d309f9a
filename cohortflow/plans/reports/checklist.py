"""The attendance checklist that instructors fill in during a session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import or_placeholder, printed_name
from cohortflow.sinks.pages import FIRST_DATA_ROW
from cohortflow.storage import materialize

CHECKLIST_INPUT_COLUMNS = (
    "preferred_name",
    "last_name",
    "email",
    "lesson_name",
    "milestone",
    "task",
)


def build_blank_checklist(seats: DataFrame) -> DataFrame:
    """Return one row per seated student, with its sheet ``row_no`` and all checkboxes unchecked.

    Rows are sorted by room. Within a room, students are sorted by preferred name, or by project
    in descending order if the room has multiple projects.
    """
    rows = seats.select(
        "user_id",
        F.expr("project_name AS project"),
        F.expr("room AS breakout_room"),
        or_placeholder("lesson_name").alias("last_lesson"),
        or_placeholder("milestone").alias("milestone"),
        or_placeholder("task").alias("last_task"),
        printed_name("preferred_name").alias("first_name"),
        printed_name("last_name").alias("last_name"),
        or_placeholder("email").alias("email"),
        "position",
        F.expr(
            "size(collect_set(project_name) OVER (PARTITION BY room)) > 1 AS is_mixed"
        ),
        F.expr(f"position - seat + {FIRST_DATA_ROW - 1} AS rows_above"),
    )
    row_number_in_room = """
        row_number() OVER (
            PARTITION BY breakout_room
            ORDER BY project DESC, IF(is_mixed, NULL, first_name), position
        )
    """
    return rows.selectExpr(
        f"rows_above + {row_number_in_room} AS row_no",
        "* EXCEPT (position, is_mixed, rows_above)",
        "false AS is_here",
        "false AS seen_instructor",
        "false AS updated_tasks",
        "'' AS comment_text",
    )


def compute_room_spans(seats: DataFrame) -> DataFrame:
    """Compute the sheet row range of each room and of its group label.

    ``mixed_rows`` counts the students on the first-listed project of a multi-project room. A group
    label's first row is offset by the sum of ``mixed_rows`` across the group's rooms.
    """
    rooms = materialize(
        seats.groupBy("room", "group_name", "group_size")
        .agg(
            F.expr(f"min(position) + {FIRST_DATA_ROW - 1} AS first_row"),
            F.expr(f"max(position) + {FIRST_DATA_ROW - 1} AS last_row"),
            F.expr(
                f"min(position - rank_in_group) + {FIRST_DATA_ROW} AS group_first_row"
            ),
            F.collect_list("project_name").alias("projects"),
        )
        .selectExpr(
            "* EXCEPT (projects)",
            "IF(array_min(projects) = array_max(projects), 0L,"
            " size(projects) - size(array_remove(projects, array_max(projects)))) AS mixed_rows",
        ),
        "room-spans",
    )
    label_offsets = (
        rooms.filter("mixed_rows > 0")
        .groupBy("group_name")
        .agg(F.sum("mixed_rows").alias("shift"))
    )
    return rooms.join(
        materialize(label_offsets, "label-shifts"), "group_name", "left"
    ).selectExpr(
        "room",
        "group_name",
        "first_row",
        "last_row",
        "mixed_rows",
        "group_first_row + coalesce(shift, 0) AS label_first_row",
        "group_first_row + group_size - 1 AS label_last_row",
    )
