"""Streaming attendance metrics from uploaded checklist rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortflow.functions.text import or_placeholder
from cohortflow.streaming.arrivals import deduplicate_stream


def compute_attendance_increments(checklists: DataFrame) -> DataFrame:
    """Deduplicate checklist rows and emit count increments keyed by session date and project."""
    increments = checklists.withColumn("project", or_placeholder("project")).selectExpr(
        "session_date",
        "sheet_row",
        "project",
        "1L AS listed",
        "bigint(is_here IS TRUE) AS present",
        "bigint(seen_instructor IS TRUE) AS seen",
        "bigint(updated_tasks IS TRUE) AS updated",
    )
    return deduplicate_stream(increments).drop("sheet_row")
