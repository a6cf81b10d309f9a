"""Maintenance jobs that move data between stores and return no result."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cohortflow.settings import DEFAULTS, Settings
from cohortflow.sinks.chat import ChatHistory
from cohortflow.sinks.checklists import ChecklistArchive, LiveChecklist, roll_over
from cohortflow.sinks.snapshots import export_snapshots
from cohortflow.sources.chat import read_chat_export
from cohortflow.sources.course import Source, open_course


def refresh_snapshots(spark: SparkSession, source: Source, output_dir: str) -> None:
    """Refresh the CSV ``snapshots`` used as the roster's fallback source."""
    export_snapshots(open_course(spark, source), f"{output_dir}/snapshots")


def roll_over_checklist(
    spark: SparkSession,
    output_dir: str,
    settings: Settings = DEFAULTS,
    keep_lines: bool = True,
) -> None:
    """Move yesterday's filled ``checklist`` into ``checklist_archive``, leaving only its header."""
    live_checklist = LiveChecklist(spark, f"{output_dir}/checklist")
    archive = ChecklistArchive(spark, f"{output_dir}/checklist_archive")
    roll_over(live_checklist, archive, settings.as_of, keep_lines)


def ingest_chat(spark: SparkSession, export: str, output_dir: str) -> None:
    """Ingest new messages from a JSON export into ``chat_history``."""
    ChatHistory(spark, f"{output_dir}/chat_history").ingest(
        read_chat_export(spark, export)
    )
