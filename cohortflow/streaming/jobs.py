"""Streaming jobs that incrementally update a live table from its event log and return the table.

With an ``inbox``, a job reads the Parquet files added there since its last run with the same
``output_dir``. Without one, it replays the source table in several micro-batches to backfill a new
live table; later runs process only new rows. With a trigger ``interval`` such as ``"1 minute"``, a
job polls for new files until its query is stopped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans.roster.build import ROSTER_COLUMNS
from cohortflow.plans.roster.progress import get_latest_attempts
from cohortflow.session import run_concurrently
from cohortflow.settings import DEFAULTS, Settings
from cohortflow.sources.course import Source, open_course
from cohortflow.storage import output_path, scratch_path
from cohortflow.streaming.attendance import compute_attendance_increments
from cohortflow.streaming.feeds import (
    BatchHandler,
    start_foreach_batch,
    read_inbox_stream,
    replay_table,
)
from cohortflow.streaming.progress import (
    detect_finished_milestones,
    track_furthest_tasks,
)
from cohortflow.streaming.roster import (
    FURTHEST_TASK_TABLE,
    LATEST_QUIZ_TABLE,
    build_live_roster,
)
from cohortflow.streaming.sessions import (
    SESSION_KEY,
    SESSION_SCHEMA,
    extend_sessions,
    deduplicate_quiz_openings,
)
from cohortflow.streaming.support import (
    THREAD_KEY,
    compute_request_increments,
    filter_overdue_requests,
    track_unmet_requests,
)
from cohortflow.streaming.tables import KeyedTable, AppendOnlyTable, TotalsTable


def stream_latest_quiz(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each user's latest quiz attempt as attempts arrive."""
    folder = output_path(spark, output_dir, LATEST_QUIZ_TABLE)
    attempts = _open_input_stream(spark, source, "quiz_scores", folder, inbox)
    changes = get_latest_attempts(attempts)
    table = KeyedTable(spark, f"{folder}/table", changes.schema, ["user_id"])
    _run_stream(changes, folder, table.upsert, interval)
    return table.read()


def stream_furthest_task(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each user's furthest task as task completions arrive."""
    folder = output_path(spark, output_dir, FURTHEST_TASK_TABLE)
    completions = _open_input_stream(
        spark, source, "project_tasks_complete", folder, inbox
    )
    curriculum = open_course(spark, source).table("curriculum")
    changes = track_furthest_tasks(completions, curriculum, settings.project_order)
    table = KeyedTable(spark, f"{folder}/table", changes.schema, ["user_id"])
    _run_stream(changes, folder, table.upsert, interval)
    return table.read().drop("outer_tasks")


def stream_roster(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    quiz_inbox: str | None = None,
    tick_inbox: str | None = None,
) -> DataFrame:
    """Process new attempts and task completions, then build the roster from both live tables."""
    folder = output_dir or scratch_path(spark, "live")
    run_concurrently(
        spark,
        lambda: stream_latest_quiz(spark, source, folder, quiz_inbox),
        lambda: stream_furthest_task(spark, source, settings, folder, tick_inbox),
    )
    return build_live_roster(open_course(spark, source), folder, settings).select(
        *ROSTER_COLUMNS
    )


def stream_finished_milestones(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append a single event to the outbox when a user completes all tasks in a milestone."""
    folder = output_path(spark, output_dir, "finished_milestones")
    completions = _open_input_stream(
        spark, source, "project_tasks_complete", folder, inbox
    )
    milestones, tasks = open_course(spark, source).tables(
        "project_milestones", "project_tasks"
    )
    finished_milestones = detect_finished_milestones(completions, milestones, tasks)
    outbox = AppendOnlyTable(spark, f"{folder}/outbox", finished_milestones.schema)
    _run_stream(finished_milestones, folder, outbox.append, interval)
    return outbox.read()


def stream_study_sessions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each user's quiz openings using an inactivity gap of ``gap_minutes``."""
    folder = output_path(spark, output_dir, "study_sessions")
    attempts = _open_input_stream(spark, source, "quiz_scores", folder, inbox)
    table = KeyedTable(spark, f"{folder}/table", SESSION_SCHEMA, SESSION_KEY)
    handler = partial(extend_sessions, table, gap_minutes=gap_minutes)
    _run_stream(deduplicate_quiz_openings(attempts), folder, handler, interval)
    return table.read()


def stream_support_counts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily counts of answered and unanswered support requests for each channel."""
    folder = output_path(spark, output_dir, "support_counts")
    messages = _open_input_stream(spark, source, "chat_messages", folder, inbox)
    counts = compute_request_increments(messages, settings.support_bot)
    table = TotalsTable(spark, f"{folder}/table", counts.schema, ["channel_id", "day"])
    _run_stream(counts, folder, table.add, interval)
    return table.read()


def stream_overdue_requests(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
    wait_minutes: int = 120,
) -> DataFrame:
    """Track support requests that received no reply within ``wait_minutes``."""
    folder = output_path(spark, output_dir, "overdue_requests")
    messages = _open_input_stream(spark, source, "chat_messages", folder, inbox)
    changes = track_unmet_requests(messages, settings.support_bot, wait_minutes)
    table = KeyedTable(
        spark, f"{folder}/table", changes.drop("withdrawn").schema, THREAD_KEY
    )
    _run_stream(changes, folder, table.upsert, interval)
    return filter_overdue_requests(table.read())


def stream_attendance_totals(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain attendance totals by session date and project as checklists are uploaded."""
    folder = output_path(spark, output_dir, "attendance_totals")
    checklists = _open_input_stream(spark, source, "filled_checklists", folder, inbox)
    counts = compute_attendance_increments(checklists)
    table = TotalsTable(
        spark, f"{folder}/table", counts.schema, ["session_date", "project"]
    )
    _run_stream(counts, folder, table.add, interval)
    return table.read()


def _open_input_stream(
    spark: SparkSession, source: Source, table: str, folder: str, inbox: str | None
) -> DataFrame:
    if inbox:
        return read_inbox_stream(spark, inbox, table)
    return replay_table(open_course(spark, source), table, f"{folder}/replay")


def _run_stream(
    changes: DataFrame, folder: str, handler: BatchHandler, interval: str | None
) -> None:
    start_foreach_batch(
        changes, f"{folder}/checkpoint", handler, interval
    ).awaitTermination()
