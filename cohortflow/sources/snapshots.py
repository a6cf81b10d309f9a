"""CSV snapshots of the roster's inputs, used as a fallback when the database is unreachable.

Each export has its own numbered folder, so a failed export leaves the previous one usable.
"""

from __future__ import annotations

import logging
from collections import Counter

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources.course import Course
from cohortflow.sources.csv_files import read_csv
from cohortflow.sources.schemas import SCHEMAS
from cohortflow.storage import matching_paths

SNAPSHOT_TABLES = (
    "students",
    "users",
    "quiz_scores",
    "lessons",
    "project_tasks_complete",
    "active_enrolments",
    "curriculum",
)

logger = logging.getLogger(__name__)


def snapshot_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.csv"


def read_snapshot(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a snapshot with its declared schema, dropping the leading row index."""
    return read_csv(spark, snapshot_path(folder, table), SCHEMAS[table])


def snapshot_course(spark: SparkSession, folder: str) -> Course:
    """Open the latest complete export under ``folder``, falling back to its top-level files."""
    markers = matching_paths(spark, f"{folder}/export-*/*.csv/_SUCCESS")
    table_counts = Counter(marker.rsplit("/", 2)[0] for marker in markers)
    complete = [
        export
        for export, count in table_counts.items()
        if count == len(SNAPSHOT_TABLES)
    ]
    latest = max(complete, default=folder)
    return Course(
        spark, lambda table: read_snapshot(spark, latest, table), has_views=True
    )


def open_with_fallback(
    primary: Course, snapshot_folder: str, allow_fallback: bool = False
) -> tuple[Course, str]:
    """Return the course to build the roster from and its source: ``primary`` or ``snapshot``.

    The fallback applies only when a primary table fails to open, and then to all tables, so fresh
    and stale data are never mixed. A table that opens but is missing a column still raises.
    """
    try:
        primary.tables(*SNAPSHOT_TABLES)
    except (Py4JJavaError, PySparkException) as error:
        if not allow_fallback:
            raise
        # The error message may contain the connection URL, so log only the exception type.
        logger.warning(
            "primary source failed (%s); reading snapshots", type(error).__name__
        )
        return snapshot_course(primary.spark, snapshot_folder), "snapshot"
    return primary, "primary"
