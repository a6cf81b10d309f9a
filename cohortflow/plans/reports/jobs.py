"""Jobs that publish staff reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans.messaging.recipients import opted_out_ids, with_delivery_status
from cohortflow.plans.reports.checklist import (
    CHECKLIST_INPUT_COLUMNS,
    build_blank_checklist,
    compute_room_spans,
)
from cohortflow.plans.reports.progress import (
    PROGRESS_HEADINGS,
    PROGRESS_INPUT_COLUMNS,
    build_progress_report,
    compute_progress_totals,
)
from cohortflow.plans.rooms.seating import seat_students
from cohortflow.plans.roster.build import build_roster
from cohortflow.settings import DEFAULTS, Settings
from cohortflow.sinks.checklists import prepare_live_checklist
from cohortflow.sinks.pages import replace_page
from cohortflow.sources.course import Source, open_course
from cohortflow.storage import materialize, output_path, scratch_path


def progress_report_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the CSV page ``progress`` with each active student's current progress."""
    roster = build_roster(open_course(spark, source), settings, lessons=False)
    report = build_progress_report(
        materialize(roster.select(*PROGRESS_INPUT_COLUMNS), "roster")
    )
    replace_page(
        report,
        output_path(spark, output_dir, "progress"),
        PROGRESS_HEADINGS,
        ["row_no"],
    )
    return report


def progress_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count total and chat-reachable students by project, cohort and progress status."""
    course = open_course(spark, source)
    roster = build_roster(course, settings, lessons=False)
    return compute_progress_totals(
        with_delivery_status(roster, opted_out_ids(course.table("users")))
    )


def attendance_sheet(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    archive_first: bool = False,
) -> DataFrame:
    """Overwrite the CSV page ``checklist`` with the session's blank attendance sheet.

    With ``archive_first``, a filled page is moved to ``checklist_archive``, dated the previous day.
    """
    seats = seat_students(
        open_course(spark, source), settings, carry=CHECKLIST_INPUT_COLUMNS
    )
    rows = materialize(build_blank_checklist(seats), "checklist")
    base_dir = output_dir or scratch_path(spark, "evening")
    prepare_live_checklist(spark, base_dir, settings.as_of, archive_first).show(
        rows, rows.count()
    )
    return rows


def checklist_spans(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the checklist row range of each room and group label, for merging their cells."""
    return compute_room_spans(seat_students(open_course(spark, source), settings))
