"""Per-student progress report and aggregate totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import or_placeholder
from cohortflow.operators.ordering import add_row_numbers

PROGRESS_HEADINGS = {
    "name": "Name",
    "last_name": "Last Name",
    "project_name": "Project Name",
    "milestone": "Milestone",
    "task": "Task",
}

_SORT_COLUMNS = ("project_name", "project_idx", "milestone_idx", "task_idx")
PROGRESS_INPUT_COLUMNS = (
    "user_id",
    "first_name",
    "last_name",
    "milestone",
    "task",
    *_SORT_COLUMNS,
)


def report_sort_order() -> list[Column]:
    """Return sort keys for :func:`build_progress_rows`, with null progress first per project."""
    return [
        *(F.desc_nulls_first(f"by_{name}") for name in _SORT_COLUMNS),
        F.col("user_id"),
    ]


def build_progress_rows(roster: DataFrame) -> DataFrame:
    """Each student's cells of the progress page, beside the keys that order them."""
    return roster.withColumnRenamed("first_name", "name").select(
        "user_id",
        *(or_placeholder(name).alias(name) for name in PROGRESS_HEADINGS),
        *(F.col(name).alias(f"by_{name}") for name in _SORT_COLUMNS),
    )


def build_progress_report(roster: DataFrame) -> DataFrame:
    """Build numbered report rows from a materialized roster."""
    numbered_rows = add_row_numbers(build_progress_rows(roster), report_sort_order())
    return numbered_rows.select("row_no", "user_id", *PROGRESS_HEADINGS)


def compute_progress_totals(roster: DataFrame) -> DataFrame:
    """Count students by project, cohort and status, with subtotals. Requires ``delivery_status``.

    A null dimension means all values. The grand total row is returned even for an empty roster.
    """
    counts = roster.groupBy(
        "project_name", or_placeholder("start_date").alias("cohort"), "progress_status"
    ).agg(
        F.count("*").alias("students"),
        F.expr("count_if(delivery_status = 'send') AS reachable"),
    )
    zero_row = roster.sparkSession.sql("SELECT 0L AS students, 0L AS reachable")
    return (
        counts.unionByName(zero_row, allowMissingColumns=True)
        .cube("project_name", "cohort", "progress_status")
        .agg(
            F.sum("students").alias("students"),
            F.sum("reachable").alias("reachable"),
            (F.grouping_id() == 0b111).alias("is_grand_total"),
        )
        .filter("students > 0 OR is_grand_total")
        .drop("is_grand_total")
    )
