"""Jobs that maintain stored records."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.times import day_label, midnight
from cohortflow.plans.records.merges import (
    get_best_scores,
    merge_best_scores,
    merge_verifications,
    aggregate_task_completions,
)
from cohortflow.settings import DEFAULTS, Settings
from cohortflow.sinks.checklists import PRINTED_HEADINGS, ChecklistArchive
from cohortflow.sinks.pages import append_to_page, compute_page_ranges
from cohortflow.sinks.tables import StoredTable
from cohortflow.sources.course import Source, open_course
from cohortflow.storage import materialize, output_path

_TIMESTAMP_COLUMN_BY_TABLE = {
    "quiz_scores": "submitted_at",
    "project_tasks_complete": "timestamp_completed",
}


def best_score_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    updates: str | None = None,
) -> DataFrame:
    """Upsert quiz attempts into ``best_scores`` and return the merge result for each key.

    Merges the Parquet batch ``updates`` if given, otherwise all source attempts regardless of age.
    If the table does not exist, it is first initialized from the source.
    """
    table = StoredTable(spark, output_path(spark, output_dir, "best_scores"))
    history, batch = _split_initial_and_incremental(
        table, source, "quiz_scores", updates, settings
    )
    if history is not None:
        table.replace(get_best_scores(history))
    merge_best_scores(table, batch)
    return table.read()


def verification_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    updates: str | None = None,
) -> DataFrame:
    """Upsert verification flags from task completion events into ``task_completions``.

    Merges the Parquet batch ``updates`` if given, otherwise all source events regardless of age.
    If the table does not exist, it is first initialized from the source.
    """
    table = StoredTable(spark, output_path(spark, output_dir, "task_completions"))
    history, batch = _split_initial_and_incremental(
        table, source, "project_tasks_complete", updates, settings
    )
    if history is not None:
        table.replace(aggregate_task_completions(history))
    merge_verifications(table, batch)
    return table.read()


def checklist_archive(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Archive all checklists as CSV in ``checklist_archive`` and return counts per session.

    The latest session is archived again at the end, as staff may still have been filling it in.
    """
    checklists = open_course(spark, source).table("filled_checklists")
    archive = ChecklistArchive(
        spark, output_path(spark, output_dir, "checklist_archive")
    )
    archive.store(checklists)
    archive.store(
        checklists.filter(F.col("session_date") == _latest_evening(checklists))
    )
    return (
        archive.read()
        .groupBy("session_date")
        .agg(
            day_label("session_date").alias("label"),
            F.count("*").alias("archived_rows"),
            F.count_if("is_here").alias("present"),
            F.expr("count_if(is_here IS NULL) AS unmarked"),
            F.expr("count_if(comment_text <> '') AS comments"),
            F.expr("coalesce(sum(length(comment_text)), 0) AS comment_chars"),
        )
    )


def checklist_append_extents(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append new rows to ``checklist_page``, grouped by room, and return each room's cell ranges.

    Earlier sessions and the latest session are appended in separate batches. Late-arriving rows
    for an already appended room go to the end of the page as an additional block for that room.
    """
    sort_order = ["session_date", F.asc_nulls_last("breakout_room"), "sheet_row"]
    checklists = open_course(spark, source).table("filled_checklists")
    rows = checklists.select("session_date", "sheet_row", *PRINTED_HEADINGS).distinct()
    page = StoredTable(spark, output_path(spark, output_dir, "checklist_page"))
    if page.exists():
        new_rows = rows.join(page.read(), ["session_date", "sheet_row"], "left_anti")
        rows = materialize(new_rows, "new-lines")

    latest_date = _latest_evening(checklists)
    append_to_page(page, rows.filter(F.col("session_date") < latest_date), sort_order)
    append_to_page(page, rows.filter(F.col("session_date") == latest_date), sort_order)
    return compute_page_ranges(
        page.read(), ["session_date", "breakout_room"], len(PRINTED_HEADINGS)
    )


def _latest_evening(checklists: DataFrame) -> date | None:
    return checklists.agg(F.max("session_date")).first()[0]


def _split_initial_and_incremental(
    table: StoredTable,
    source: Source,
    source_table: str,
    updates: str | None,
    settings: Settings,
) -> tuple[DataFrame | None, DataFrame]:
    """Return the initial load (``None`` if ``table`` exists) and the incremental batch to merge.

    Without ``updates``, the initial load contains only rows dated before last month, so that the
    first merge reports the changes since then.
    """
    course = open_course(table.spark, source)
    if updates:
        batch = course.replacing(
            **{source_table: table.spark.read.parquet(updates)}
        ).table(source_table)
        return None if table.exists() else course.table(source_table), batch
    events = course.table(source_table)
    if table.exists():
        return None, events
    last_month_start = (settings.as_of.replace(day=1) - timedelta(days=1)).replace(
        day=1
    )
    is_before_cutoff = F.col(_TIMESTAMP_COLUMN_BY_TABLE[source_table]) < midnight(
        last_month_start
    )
    return events.filter(is_before_cutoff), events.filter(
        ~is_before_cutoff.eqNullSafe(True)
    )
