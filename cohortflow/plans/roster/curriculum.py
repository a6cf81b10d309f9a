"""Ordering and ranking of curriculum tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import map_lookup
from cohortflow.operators.ordering import add_row_numbers
from cohortflow.storage import materialize

TASK_SORT_COLUMNS = ("project", "milestone_idx", "task_idx", "task_id")
_TASK_ORDER_BY = "ORDER BY " + ", ".join(
    f"{name} NULLS LAST" for name in TASK_SORT_COLUMNS
)


def project_rank(project_order: Sequence[str]) -> Column:
    """Return the 0-based index of ``project`` among the core projects, or null for an elective."""
    return map_lookup(
        "project", {name: idx for idx, name in enumerate(project_order)}
    ).cast("int")


def build_outline(curriculum: DataFrame) -> DataFrame:
    """Number the tasks in project name order and flag milestone and project boundaries."""
    milestone_window = f"OVER (PARTITION BY project, milestone_id {_TASK_ORDER_BY})"
    flagged = curriculum.selectExpr(
        "*",
        f"lead(task_id) OVER (PARTITION BY project {_TASK_ORDER_BY}) IS NULL AS closes_project",
        f"lag(task_id) {milestone_window} IS NULL AS opens_milestone",
        f"lead(task_id) {milestone_window} IS NULL AS closes_milestone",
    )
    return add_row_numbers(
        flagged, [F.asc_nulls_last(name) for name in TASK_SORT_COLUMNS]
    )


def rank_tasks(curriculum: DataFrame, project_order: Sequence[str]) -> DataFrame:
    """Add ``reach``, a numeric sort key that orders tasks across the whole course.

    Electives sort after the core projects. Encoding the order in one number makes the furthest
    completed task a plain ``max``, which Spark partially aggregates before the shuffle without
    sorting. ``project_key`` is a similar numeric surrogate for the project name.
    """
    offset = f"shiftleft(bigint(coalesce(project_idx, {len(project_order)})), 32)"
    ranked = curriculum.withColumn(
        "project_idx", project_rank(project_order)
    ).selectExpr(
        "*",
        f"{offset} + row_number() OVER (PARTITION BY project_idx {_TASK_ORDER_BY}) AS reach",
        f"nvl2(project, {offset}, NULL)"
        " + dense_rank() OVER (PARTITION BY project_idx ORDER BY project NULLS LAST)"
        " AS project_key",
        f"lead(task_id) OVER (PARTITION BY project_idx, milestone_id {_TASK_ORDER_BY}) IS NULL"
        " AS closes_milestone",
    )
    return materialize(ranked, "ranked-tasks")


def number_project_steps(curriculum: DataFrame) -> DataFrame:
    """Return each task's 1-based ``step_no`` in its project and the project's ``tasks_total``."""
    steps = curriculum.selectExpr(
        "task_id",
        "project_id",
        "milestone_id",
        f"row_number() OVER (PARTITION BY project_id {_TASK_ORDER_BY}) AS step_no",
        "count(*) OVER (PARTITION BY project_id) AS tasks_total",
    )
    return materialize(steps, "project-steps")
