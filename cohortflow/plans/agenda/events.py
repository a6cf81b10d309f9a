"""Parse, validate and label events from the manually maintained event tabs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import fill_template, map_lookup
from cohortflow.functions.times import parse_sheet_date

# Maps each event tab to its event type. Entry order determines tab_no.
EVENT_TYPES = {"Demos": "Demo", "Presentations": "Presentation", "Q&A": "Q&A"}

# Agenda label templates for each event type.
DEMO_TEMPLATE = (
    "Demo hosted by {host}: {name}. {host} will show you {description}. "
    "The demo will be hosted in room {room}. Difficulty: {difficulty}"
)
PRESENTATION_TEMPLATE = "{name} hosted by {host}. {host} will {description}"
OPEN_Q_AND_A_TEMPLATE = "Q&A with {host}. {host} will {description}. The session will be hosted in room {room}. "
PROJECT_Q_AND_A_TEMPLATE = (
    "{name} hosted by {host}. If you are on the {project} project, "
    "{host} will help you {description}. The session will be hosted in room {room}. "
)


def tag_events(agenda_rows: DataFrame) -> DataFrame:
    """Filter to rows from the event tabs and add ``event_type`` and ``tab_no``."""
    return agenda_rows.filter(F.col("tab").isin(*EVENT_TYPES)).withColumns(
        {
            "event_type": map_lookup("tab", EVENT_TYPES),
            "tab_no": map_lookup(
                "tab", {tab: index for index, tab in enumerate(EVENT_TYPES)}
            ),
        }
    )


def parse_event_dates(agenda_rows: DataFrame) -> DataFrame:
    """Return tagged events with ``event_ts``, ``day`` and a ``date_state`` of ok, blank or bad.

    ``calendar_place`` is a sort key that orders by timestamp (nulls last), then by tab and row.
    """
    return (
        tag_events(agenda_rows)
        .withColumn("event_ts", parse_sheet_date(F.trim("event_date")))
        .selectExpr(
            "*",
            "to_date(event_ts) AS day",
            "CASE WHEN event_ts IS NOT NULL THEN 'ok' WHEN trim(event_date) <> '' THEN 'bad'"
            " ELSE 'blank' END AS date_state",
            "struct(event_ts IS NULL AS undated, event_ts, tab_no, source_row) AS calendar_place",
        )
    )


def validate_event_dates(events: DataFrame) -> None:
    """Raise ``ValueError`` if any event has a non-blank date that could not be parsed."""
    invalid_row = (
        events.filter("date_state = 'bad'")
        .select("tab", "source_row", "event_date")
        .first()
    )
    if invalid_row:
        raise ValueError(
            f"unreadable date {invalid_row.event_date!r} in {invalid_row.tab}, row {invalid_row.source_row}"
        )


def event_label(demo_room: int) -> Column:
    """Build the agenda label for a tagged event. An unknown ``event_type`` fails the query."""
    columns = ("name", "host", "description", "difficulty", "project")
    fields = {
        "room": F.lit(demo_room),
        **{column: F.expr(column) for column in columns},
    }
    is_open_q_and_a = F.expr("event_type = 'Q&A' AND project = 'Any'")
    return (
        F.when(F.expr("event_type = 'Demo'"), fill_template(DEMO_TEMPLATE, **fields))
        .when(
            F.expr("event_type = 'Presentation'"),
            fill_template(PRESENTATION_TEMPLATE, **fields),
        )
        .when(is_open_q_and_a, fill_template(OPEN_Q_AND_A_TEMPLATE, **fields))
        .when(
            F.expr("event_type = 'Q&A'"),
            fill_template(PROJECT_Q_AND_A_TEMPLATE, **fields),
        )
        .otherwise(
            F.raise_error(F.format_string("unknown event type: %s", "event_type"))
        )
    )
