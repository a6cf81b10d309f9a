"""Export the CSV snapshots used as the roster's fallback source."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.session import run_concurrently
from cohortflow.sinks.pages import csv_writer
from cohortflow.sources.course import Course
from cohortflow.sources.snapshots import SNAPSHOT_TABLES, snapshot_path
from cohortflow.storage import matching_paths, materialize


def write_snapshot(rows: DataFrame, folder: str, table: str) -> None:
    """Write a snapshot. Its unnamed first column is an increasing row index that may have gaps."""
    indexed_df = rows.select(F.monotonically_increasing_id().alias(""), "*")
    csv_writer(indexed_df).mode("errorifexists").csv(snapshot_path(folder, table))


def export_snapshots(course: Course, folder: str) -> None:
    """Write a new export of all seven snapshots, joining task completions to the curriculum."""
    existing_exports = matching_paths(course.spark, f"{folder}/export-*")
    export_number = (
        int(existing_exports[-1].rpartition("-")[2]) + 1 if existing_exports else 1
    )
    export_path = f"{folder}/export-{export_number:06d}"

    tables = dict(zip(SNAPSHOT_TABLES, course.tables(*SNAPSHOT_TABLES)))
    tables["curriculum"] = materialize(tables["curriculum"], "curriculum")
    tables["project_tasks_complete"] = tables["project_tasks_complete"].join(
        tables["curriculum"], "task_id"
    )
    run_concurrently(
        course.spark,
        *(
            partial(write_snapshot, df, export_path, name)
            for name, df in tables.items()
        ),
    )
