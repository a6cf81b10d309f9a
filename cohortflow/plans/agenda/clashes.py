"""Detect scheduling clashes: events that need the same room or host at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortflow.functions.times import minute_of_day

# The resources booked by an event. Demos and Q&A sessions share the demo room.
_RESOURCES = """
    explode(array_compact(array(
        IF(event_type <> 'Presentation', 'room', NULL), 'host ' || nullif(host, '')
    ))) AS resource
"""


def find_clashes(events: DataFrame) -> DataFrame:
    """Return one row per pair of dated events that overlap and share the demo room or a host.

    Two events overlap exactly when one starts while the other is running. An equi-join of start
    minutes to running minutes, per day and resource, therefore avoids non-overlapping pairs.
    """
    bookings = (
        events.withColumns(
            {"opens": minute_of_day("starts"), "closes": minute_of_day("ends")}
        )
        .filter("day IS NOT NULL AND opens < closes")
        .selectExpr(
            "day",
            _RESOURCES,
            "struct(calendar_place, event_type, source_row, host, opens, closes) AS event",
        )
    )
    running_minutes = bookings.selectExpr(
        "day",
        "resource",
        "explode(sequence(event.opens, event.closes - 1)) AS minute",
        "event AS running",
    )
    start_minutes = bookings.selectExpr(
        "day", "resource", "event.opens AS minute", "event AS starting"
    )
    return (
        running_minutes.join(start_minutes, ["day", "resource", "minute"])
        .filter(
            "running.opens < minute OR running.calendar_place < starting.calendar_place"
        )
        .selectExpr(
            "day",
            "resource",
            "least(running, starting) AS a",
            "greatest(running, starting) AS b",
        )
        .selectExpr(
            "a.event_type AS type_a",
            "a.source_row AS row_a",
            "b.event_type AS type_b",
            "b.source_row AS row_b",
            "day",
            "least(a.closes, b.closes) - greatest(a.opens, b.opens) AS overlap_minutes",
            "'Presentation' NOT IN (a.event_type, b.event_type) AS same_room",
            "coalesce(a.host = b.host AND a.host <> '', false) AS same_host",
            "resource",
        )
        # Deduplicate pairs that matched on both room and host.
        .filter("resource = 'room' OR NOT same_room")
        .drop("resource")
    )
