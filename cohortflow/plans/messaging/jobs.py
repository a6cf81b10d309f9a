"""Idempotent jobs that queue messages in ``outbox`` or write per-group text files.

``channels`` lists the target channels and defaults to every channel with message history.
``opt_outs`` lists chat ids to suppress in addition to the account-level opt-outs.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.plans.agenda.daily import agenda_text
from cohortflow.plans.messaging.channels import agendas_per_channel, staff_message
from cohortflow.plans.messaging.dispatch import (
    AGENDA_KIND,
    UNREACHABLE_HEADINGS,
    build_channel_entries,
    assign_send_order,
    build_student_entries,
)
from cohortflow.plans.messaging.groups import (
    ANNOUNCEMENT_INPUTS,
    BRIEFING_INPUTS,
    announcement_lines,
    briefing_blocks,
    prepend_header_lines,
)
from cohortflow.plans.messaging.notices import plan_week
from cohortflow.plans.messaging.recipients import opted_out_ids, with_delivery_status
from cohortflow.plans.messaging.students import (
    MESSAGE_INPUTS,
    STUDENT_KIND,
    compose_messages,
    message_details,
    queue_messages,
    with_message,
)
from cohortflow.plans.rooms.seating import seat_students
from cohortflow.plans.roster.build import MEMBER_TABLES
from cohortflow.session import run_concurrently
from cohortflow.settings import DEFAULTS, Settings
from cohortflow.sinks.outbox import Outbox
from cohortflow.sinks.pages import replace_page
from cohortflow.sinks.texts import replace_group_texts
from cohortflow.sources.course import Course, Source, open_course
from cohortflow.sources.id_lists import IdList, read_channels
from cohortflow.storage import materialize, output_path


def recipient_status(
    spark: SparkSession, source: Source, opt_outs: IdList | None = None
) -> DataFrame:
    """Classify each account as reachable, opted out, or missing a valid chat id."""
    users = open_course(spark, source).table("users")
    return with_delivery_status(
        users.select("user_id", "slack_id"), opted_out_ids(users, opt_outs)
    )


def student_messages(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    opt_outs: IdList | None = None,
) -> DataFrame:
    """Queue each student's message, with room, roommates, agenda and the weekday's notice."""
    inputs = _load_message_inputs(open_course(spark, source), settings, opt_outs)
    messages = compose_messages(*inputs, settings)
    queue_messages(_open_outbox(spark, output_dir), messages, settings)
    return messages


def message_dispatch(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    channels: IdList | None = None,
    opt_outs: IdList | None = None,
) -> DataFrame:
    """Queue the session's agendas, digests and student messages, each kind in send order.

    Students without a valid chat id are written to the CSV page ``unreachable`` so that staff can
    contact them manually.
    """
    course = open_course(spark, source)
    outbox = _open_outbox(spark, output_dir)

    def build_student_messages() -> DataFrame:
        seats, suppressed_ids, agenda = _load_message_inputs(course, settings, opt_outs)
        return with_message(
            assign_send_order(message_details(seats, suppressed_ids)), agenda, settings
        )

    entries, messages = run_concurrently(
        spark,
        lambda: build_channel_entries(course, channels, settings),
        build_student_messages,
    )
    entries[STUDENT_KIND] = build_student_entries(messages)
    for kind, df in entries.items():
        outbox.queue(df, settings.as_of, kind)
    replace_page(
        messages.filter("delivery_status = 'no_id'"),
        output_path(spark, output_dir, "unreachable"),
        UNREACHABLE_HEADINGS,
        ["room", "seat"],
    )
    labelled_dfs = (
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in entries.items()
    )
    return reduce(DataFrame.union, labelled_dfs).withColumnRenamed("text", "message")


def weekday_notices(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the week's daily notice, student count, practice room and first free room."""
    return plan_week(*open_course(spark, source).tables(*MEMBER_TABLES), settings)


def instructor_message(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Queue the session's agenda for the staff channel."""
    message = staff_message(open_course(spark, source).table("agenda_rows"), settings)
    channel = F.lit(settings.staff_channel)
    entry = message.select(
        channel.alias("recipient_key"),
        channel.alias("channel"),
        F.col("message").alias("text"),
    )
    _open_outbox(spark, output_dir).queue(entry, settings.as_of, "staff")
    return message


def channel_agendas_daily(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    channels: IdList | None = None,
) -> DataFrame:
    """Queue the day's agenda for every chat channel."""
    agendas = _channel_agendas(open_course(spark, source), channels, "daily", settings)
    entries = agendas.selectExpr(
        "channel_id AS recipient_key", "channel_id AS channel", "agenda AS text"
    )
    _open_outbox(spark, output_dir).queue(entries, settings.as_of, AGENDA_KIND)
    return agendas.withColumnRenamed("agenda", "message")


def channel_agendas_weekly(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    channels: IdList | None = None,
) -> DataFrame:
    """Queue the week's agendas, one per chat channel and day.

    Entries are keyed by the week's Monday, so a rerun on another weekday adds no duplicates.
    """
    agendas = _channel_agendas(open_course(spark, source), channels, "weekly", settings)
    entries = agendas.selectExpr(
        "concat(channel_id, '/', day) AS recipient_key",
        "channel_id AS channel",
        r"concat(date_format(day, 'EEEE d MMMM'), '\n', item_lines) AS text",
    )
    _open_outbox(spark, output_dir).queue(entries, settings.week[0], "channel_weekly")
    return agendas.drop("agenda")


def group_announcements(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each cohort's greeting, agenda and rooms to ``announcements``; return room lines."""
    course = open_course(spark, source)
    settings = replace(settings, grouping="cohort")
    seats = seat_students(course, settings, carry=ANNOUNCEMENT_INPUTS)
    lines = materialize(announcement_lines(seats), "announcement-lines")
    texts = prepend_header_lines(
        lines, agenda_text(course.table("agenda_rows"), settings), settings
    )
    replace_group_texts(
        texts, output_path(spark, output_dir, "announcements"), settings.as_of
    )
    return lines


def staff_briefings(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each cohort's rooms and students' last lessons to ``briefings``; return room blocks."""
    course = open_course(spark, source)
    settings = replace(settings, grouping="cohort")
    seats = seat_students(course, settings, carry=BRIEFING_INPUTS)
    blocks = materialize(briefing_blocks(seats), "briefing-blocks")
    lines = blocks.selectExpr("group_name", "room AS line_no", "block AS line")
    texts = prepend_header_lines(
        lines, agenda_text(course.table("agenda_rows"), settings), settings
    )
    replace_group_texts(
        texts, output_path(spark, output_dir, "briefings"), settings.as_of
    )
    return blocks


def _load_message_inputs(
    course: Course, settings: Settings, opt_outs: IdList | None
) -> list:
    """Load the seat assignments, suppressed chat ids and agenda text concurrently."""
    return run_concurrently(
        course.spark,
        lambda: seat_students(course, settings, carry=MESSAGE_INPUTS),
        lambda: opted_out_ids(course.table("users"), opt_outs),
        lambda: agenda_text(course.table("agenda_rows"), settings),
    )


def _channel_agendas(
    course: Course, channels: IdList | None, frequency: str, settings: Settings
) -> DataFrame:
    channel_ids = read_channels(course, channels)
    agenda_rows = course.table("agenda_rows")
    return materialize(
        agendas_per_channel(channel_ids, agenda_rows, frequency, settings), "agendas"
    )


def _open_outbox(spark: SparkSession, output_dir: str | None) -> Outbox:
    return Outbox(spark, output_path(spark, output_dir, "outbox"))
