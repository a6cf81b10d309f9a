"""Prepare an evening: progress page, rooms, checklist and messages, all from one roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.plans.agenda.daily import agenda_text
from cohortflow.plans.evening.tally import (
    count_rows_per_cohort,
    count_rows_per_project_group,
    summarize_outputs,
)
from cohortflow.plans.messaging.dispatch import build_channel_entries
from cohortflow.plans.messaging.recipients import opted_out_ids
from cohortflow.plans.messaging.students import (
    MESSAGE_INPUTS,
    STUDENT_KIND,
    compose_messages,
    queue_messages,
)
from cohortflow.plans.reports.checklist import (
    CHECKLIST_INPUT_COLUMNS,
    build_blank_checklist,
)
from cohortflow.plans.reports.progress import (
    PROGRESS_HEADINGS,
    build_progress_rows,
    report_sort_order,
)
from cohortflow.plans.rooms.seating import ASSIGNMENT_COLUMNS, assign_rooms
from cohortflow.plans.roster.build import build_roster
from cohortflow.session import run_concurrently
from cohortflow.settings import DEFAULTS, Settings
from cohortflow.sinks.checklists import LiveChecklist, prepare_live_checklist
from cohortflow.sinks.days import overwrite_day_partitions
from cohortflow.sinks.outbox import Outbox
from cohortflow.sinks.pages import replace_page
from cohortflow.sources.course import Course, Source, open_course
from cohortflow.sources.csv_files import read_csv
from cohortflow.sources.id_lists import IdList
from cohortflow.storage import materialize, scratch_path
from cohortflow.streaming.roster import build_live_roster


def daily_session_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    live_dir: str | None = None,
    channels: IdList | None = None,
    opt_outs: IdList | None = None,
    archive_first: bool = False,
) -> DataFrame:
    """Write ``progress``, ``rooms``, ``checklist`` and ``outbox``, and return counts per group.

    The job is idempotent and can be restarted after a failure at any point: the pages and the
    day's rooms partition are overwritten, and the outbox skips messages already queued. The logs
    are read once, or not at all if ``live_dir`` points to the output of ``stream_roster``.

    Any listed ``channels`` also get the agenda and their support digest, and ``opt_outs`` lists
    additional chat ids that must not be messaged. With ``archive_first``, a filled checklist is
    moved to ``checklist_archive``, under the previous day, instead of being overwritten.
    """
    course = open_course(spark, source)
    base_dir = output_dir or scratch_path(spark, "evening")
    roster, agenda, suppressed_ids = run_concurrently(
        spark,
        lambda: _materialize_roster(course, settings, live_dir),
        lambda: agenda_text(course.table("agenda_rows"), settings),
        lambda: opted_out_ids(course.table("users"), opt_outs),
    )
    passthrough_columns = dict.fromkeys((*CHECKLIST_INPUT_COLUMNS, *MESSAGE_INPUTS))
    channel_entries = (
        {} if channels is None else build_channel_entries(course, channels, settings)
    )
    checklist = prepare_live_checklist(spark, base_dir, settings.as_of, archive_first)
    outbox = Outbox(spark, f"{base_dir}/outbox")
    for kind, entries in channel_entries.items():
        outbox.queue(entries, settings.as_of, kind)

    progress_rows = build_progress_rows(roster)
    page, assignments = run_concurrently(
        spark,
        lambda: _publish_progress(progress_rows, f"{base_dir}/progress"),
        lambda: materialize(
            assign_rooms(roster, settings, list(passthrough_columns)), "seats"
        ),
    )
    rooms, *other_outputs = run_concurrently(
        spark,
        lambda: _publish_rooms(assignments, f"{base_dir}/rooms", settings),
        lambda: _publish_checklist(assignments, checklist),
        lambda: _publish_messages(
            assignments, suppressed_ids, agenda, outbox, settings
        ),
    )
    if settings.grouping == "cohort":
        return summarize_outputs(
            count_rows_per_cohort(page, progress_rows, rooms), rooms, *other_outputs
        )
    return summarize_outputs(
        count_rows_per_project_group(page, rooms), rooms, *other_outputs
    )


def _materialize_roster(
    course: Course, settings: Settings, live_dir: str | None
) -> DataFrame:
    roster = (
        build_live_roster(course, live_dir, settings)
        if live_dir
        else build_roster(course, settings)
    )
    return materialize(roster, "roster")


def _publish_progress(progress_rows: DataFrame, path: str) -> DataFrame:
    replace_page(progress_rows, path, PROGRESS_HEADINGS, report_sort_order())
    page = read_csv(
        progress_rows.sparkSession,
        path,
        dict.fromkeys(PROGRESS_HEADINGS.values(), "string"),
    )
    return page.toDF(*PROGRESS_HEADINGS)


def _publish_rooms(assignments: DataFrame, path: str, settings: Settings) -> DataFrame:
    rooms = assignments.select(
        F.lit(settings.as_of).alias("as_of"), *ASSIGNMENT_COLUMNS
    )
    return overwrite_day_partitions(rooms, path, [settings.as_of])


def _publish_checklist(assignments: DataFrame, checklist: LiveChecklist) -> DataFrame:
    checklist.reset()
    checklist.show(build_blank_checklist(assignments), assignments.count())
    return checklist.cells()


def _publish_messages(
    assignments: DataFrame,
    suppressed_ids: DataFrame,
    agenda: str,
    outbox: Outbox,
    settings: Settings,
) -> DataFrame:
    queue_messages(
        outbox,
        compose_messages(assignments, suppressed_ids, agenda, settings),
        settings,
    )
    return outbox.queued(settings.as_of, STUDENT_KIND)
