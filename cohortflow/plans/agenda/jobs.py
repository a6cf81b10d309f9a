"""Jobs that process the event sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.ordering import add_row_numbers
from cohortflow.plans.agenda.clashes import find_clashes
from cohortflow.plans.agenda.daily import render_agendas
from cohortflow.plans.agenda.events import (
    parse_event_dates,
    event_label,
    validate_event_dates,
    tag_events,
)
from cohortflow.settings import DEFAULTS, Settings
from cohortflow.sinks.tables import StoredTable
from cohortflow.sources.course import Source, open_course
from cohortflow.storage import output_path


def event_calendar(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge the event tabs into one typed calendar, numbered in chronological order.

    Rows with an unparseable date are also written to ``event_quarantine``. In ``strict`` mode they
    fail the job instead.
    """
    agenda_rows = open_course(spark, source).table("agenda_rows")
    events = parse_event_dates(agenda_rows)
    if strict:
        validate_event_dates(events)
    quarantine = StoredTable(spark, output_path(spark, output_dir, "event_quarantine"))
    quarantine.replace(
        events.filter("date_state = 'bad'").selectExpr(*agenda_rows.columns)
    )
    return add_row_numbers(events.drop("description"), ["calendar_place"]).select(
        "event_type",
        "source_row",
        "row_no",
        "event_ts",
        "date_state",
        F.col("day").eqNullSafe(settings.as_of).alias("is_today"),
        "starts",
        "ends",
        "name",
        "difficulty",
        "project",
    )


def event_descriptions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Render the agenda label for each demo, presentation and Q&A session."""
    events = tag_events(open_course(spark, source).table("agenda_rows"))
    return events.select(
        "tab", "source_row", event_label(settings.demo_room).alias("label")
    )


def daily_agenda(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Render the agenda for ``settings.as_of`` and for every other day that has events."""
    agenda_rows = open_course(spark, source).table("agenda_rows")
    return render_agendas(agenda_rows, [settings.as_of], settings, all_event_days=True)


def agenda_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Find events that overlap in time while needing the same demo room or the same host."""
    return find_clashes(
        parse_event_dates(open_course(spark, source).table("agenda_rows"))
    )
