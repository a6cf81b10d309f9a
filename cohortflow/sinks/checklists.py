"""The live attendance checklist, its archive, and the nightly rollover between them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.times import day_label
from cohortflow.operators.ordering import add_row_numbers
from cohortflow.sinks.pages import (
    FIRST_DATA_ROW,
    csv_writer,
    replace_numbered_page,
    replace_page,
)
from cohortflow.sources.csv_files import read_csv
from cohortflow.sources.schemas import (
    SCHEMAS,
    MissingColumnError,
    conform_to_schema,
    create_empty_df,
)
from cohortflow.storage import matching_paths

# Sheet headers: eight generated columns, followed by the ones that staff fill in.
PRINTED_HEADINGS = {
    "project": "Project",
    "breakout_room": "Breakout Room",
    "last_lesson": "Last Lesson",
    "milestone": "Milestone",
    "last_task": "Last Task",
    "first_name": "First Name",
    "last_name": "Last name",
    "email": "Email",
}
STAFF_HEADINGS = {
    "is_here": "Is here?",
    "seen_instructor": "Has seen an instructor?",
    "updated_tasks": "Updated their project tasks",
    "comment_text": "Any comment?",
}
_HEADINGS = PRINTED_HEADINGS | STAFF_HEADINGS
_NUMBERED_HEADINGS = {"sheet_row": "Row"} | _HEADINGS
_ARCHIVE_SCHEMA = SCHEMAS["filled_checklists"]


class LiveChecklist:
    """The CSV checklist for the current session.

    Sheet row numbers are derived from each row's position in the CSV, unless it has an extra
    ``Row`` column, as the export of a sheet with gaps does.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def cells(self) -> DataFrame:
        """Read the checklist without row numbers."""
        return self._read(_HEADINGS)

    def read(self) -> DataFrame:
        """Read the checklist with row numbers in ``sheet_row``."""
        try:
            return self._read(_NUMBERED_HEADINGS)
        except MissingColumnError:
            position = F.struct(F.input_file_name(), F.monotonically_increasing_id())
            df = self.cells().withColumn("place", position)
            return add_row_numbers(df, ["place"], "sheet_row", FIRST_DATA_ROW).drop(
                "place"
            )

    def show(self, df: DataFrame, row_count: int) -> None:
        """Overwrite the checklist with ``row_count`` rows. ``row_no`` must be consecutive."""
        replace_numbered_page(df, self.path, _HEADINGS, row_count)

    def fill(self, df: DataFrame) -> None:
        """Overwrite the checklist, preserving ``sheet_row`` in the ``Row`` column."""
        replace_page(df, self.path, _NUMBERED_HEADINGS, ["sheet_row"])

    def reset(self) -> None:
        """Clear the checklist, keeping only the header."""
        replace_page(
            create_empty_df(self.spark, _ARCHIVE_SCHEMA),
            self.path,
            _HEADINGS,
            ["sheet_row"],
        )

    def has_lines(self) -> bool:
        return self._has_any("true")

    def is_filled_in(self) -> bool:
        """Return whether staff have edited any checkbox or comment since the sheet was generated."""
        is_unedited = (
            "NOT (is_here OR seen_instructor OR updated_tasks) AND comment_text = ''"
        )
        return self._has_any(f"({is_unedited}) IS NOT TRUE")

    def _has_any(self, condition: str) -> bool:
        if not matching_paths(self.spark, f"{self.path}/*.csv"):
            return False
        return not self.cells().filter(condition).isEmpty()

    def _read(self, headings: Mapping[str, str]) -> DataFrame:
        csv_schema = {
            heading: _ARCHIVE_SCHEMA[name] for name, heading in headings.items()
        }
        return read_csv(self.spark, self.path, csv_schema).toDF(*headings)


class ChecklistArchive:
    """A CSV archive of filled checklists, partitioned by session date, e.g. ``label=2-1-2024``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def store(self, checklists: DataFrame) -> None:
        """Deduplicate and archive rows, overwriting only the partitions for their session dates."""
        deduplicated_df = (
            conform_to_schema(checklists, _ARCHIVE_SCHEMA, "the checklist")
            # A single shuffle co-locates duplicates, combines small sessions and splits large ones.
            .repartitionByRange("session_date", "sheet_row")
            .distinct()
            .withColumn("label", day_label("session_date"))
        )
        csv_writer(deduplicated_df).option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("label").csv(self.path)

    def read(self, session_date: date | None = None) -> DataFrame:
        """Read the archived rows for ``session_date``, or for all dates if it is omitted."""
        label = (
            f"{session_date.day}-{session_date.month}-{session_date.year}"
            if session_date
            else "*"
        )
        partition_glob = f"{self.path}/label={label}"
        if not matching_paths(self.spark, partition_glob):
            return create_empty_df(self.spark, _ARCHIVE_SCHEMA)
        return read_csv(self.spark, partition_glob, _ARCHIVE_SCHEMA)


def roll_over(
    checklist: LiveChecklist,
    archive: ChecklistArchive,
    as_of: date,
    keep_lines: bool = True,
) -> None:
    """Archive the live checklist under the day before ``as_of``, then clear it.

    If ``keep_lines`` is false, archiving is skipped. An archived session is overwritten only by a
    superset of its rows, so a rerun or a restart from any point never loses or duplicates rows.

    Raises:
        FileExistsError: If that date is already archived with conflicting rows, which usually means
            the checklist is from a later session. Use ``ChecklistArchive.store`` to overwrite it.
    """
    if keep_lines and checklist.has_lines():
        session_date = as_of - timedelta(days=1)
        live_df = (
            checklist.read()
            .withColumn("session_date", F.lit(session_date))
            .select(*_ARCHIVE_SCHEMA)
        )
        archived_df = archive.read(session_date)
        if archived_df.subtract(live_df).isEmpty():
            archive.store(live_df)
        elif not live_df.subtract(archived_df).isEmpty():
            raise FileExistsError(
                f"{session_date} is already archived with other lines"
            )
    checklist.reset()


def prepare_live_checklist(
    spark: SparkSession, folder: str, as_of: date, archive_first: bool
) -> LiveChecklist:
    """Return the ``checklist`` in ``folder``, ready to be overwritten with the sheet for ``as_of``.

    If ``archive_first`` is set, a checklist that staff have filled in is rolled over into the
    folder's ``checklist_archive``. The blank checklist found by a rerun is never archived.
    """
    checklist = LiveChecklist(spark, f"{folder}/checklist")
    if archive_first and checklist.is_filled_in():
        roll_over(
            checklist, ChecklistArchive(spark, f"{folder}/checklist_archive"), as_of
        )
    return checklist
