"""Per-group row counts for reconciling an evening's persisted outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import or_placeholder


def count_rows_per_project_group(page: DataFrame, rooms: DataFrame) -> DataFrame:
    """Count the progress page's rows per project group, as ``progress_rows``."""
    project_groups = rooms.select(
        or_placeholder("project_name").alias("project_name"), "group_name"
    )
    return (
        page.groupBy("project_name")
        .count()
        .join(project_groups.distinct(), "project_name")
        .groupBy("group_name")
        .agg(F.sum("count").alias("progress_rows"))
    )


def count_rows_per_cohort(
    page: DataFrame, expected_rows: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Count ``progress_rows`` per cohort from ``expected_rows``, as the page has no cohort column.

    Raises:
        RuntimeError: If the page's row count or checksum differs from that of ``expected_rows``.
    """
    checksum_aggs = F.count("*"), F.sum(F.xxhash64(*page.columns).cast("decimal(20)"))
    if page.agg(*checksum_aggs).first() != expected_rows.agg(*checksum_aggs).first():
        raise RuntimeError(
            "the progress page does not hold the rows that were written to it"
        )
    students_on_page = rooms.join(expected_rows, "user_id", "left_semi")
    return students_on_page.groupBy("group_name").agg(
        F.count("*").alias("progress_rows")
    )


def summarize_outputs(
    progress_counts: DataFrame,
    rooms: DataFrame,
    checklist: DataFrame,
    messages: DataFrame,
) -> DataFrame:
    """Return output row counts, the room range and message counts by status per ``group_name``."""
    statuses = messages.selectExpr(
        "bigint(recipient_key) AS user_id", "delivery_status"
    )
    checklist_counts = checklist.groupBy(F.expr("breakout_room AS room")).agg(
        F.count("*").alias("lines")
    )
    counts = (
        rooms.join(statuses, "user_id", "left")
        .groupBy("room")
        .agg(
            F.any_value("group_name").alias("group_name"),
            F.count("delivery_status").alias("messages"),
            F.expr("count_if(delivery_status = 'send') AS to_send"),
            F.expr("count_if(delivery_status = 'suppressed') AS suppressed"),
            F.expr("count_if(delivery_status = 'no_id') AS no_id"),
        )
        .join(checklist_counts, "room", "left")
        .groupBy("group_name")
        .agg(
            F.expr("coalesce(sum(lines), 0) AS checklist_rows"),
            F.sum("messages").alias("messages"),
            F.count("*").alias("rooms"),
            F.min("room").alias("first_room"),
            F.max("room").alias("last_room"),
            *(
                F.sum(status).alias(status)
                for status in ("to_send", "suppressed", "no_id")
            ),
        )
    )
    return counts.join(progress_counts, "group_name", "left").selectExpr(
        "group_name", "coalesce(progress_rows, 0) AS progress_rows", *counts.columns[1:]
    )
