"""Render daily agendas as text by merging the recurring schedule with each day's events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import pick_phrase
from cohortflow.functions.times import date_array
from cohortflow.plans.agenda.events import parse_event_dates, event_label
from cohortflow.settings import Settings
from cohortflow.sources.recurring import RECURRING_TAB

# Field order defines the sort order. Times are compared as the raw strings entered by staff.
# Recurring items have a null event_ts, so they sort before events with the same times.
_ITEM = """
    struct(
        coalesce(starts, '') AS starts, coalesce(ends, '') AS ends,
        event_ts, tab_no, source_row, coalesce(label, '') AS label
    ) AS item
"""
_ITEM_LINES = r"""
    array_join(transform(items, i -> concat('- ', i.starts, '-', i.ends, ': ', i.label, '\n')), '')
"""


def render_agendas(
    agenda_rows: DataFrame,
    days: Sequence[date],
    settings: Settings,
    all_event_days: bool = False,
) -> DataFrame:
    """Return one row per ``day`` with its ``items`` count, ``item_lines`` and ``agenda`` text.

    All ``days`` are included, even without events. ``all_event_days`` adds every day with an event.
    """
    events = parse_event_dates(agenda_rows).filter(
        F.isnotnull("day")
        if all_event_days
        else F.array_contains(date_array(days), F.col("day"))
    )
    event_items = events.withColumn(
        "label", event_label(settings.demo_room)
    ).selectExpr("day", _ITEM)
    recurring_items = (
        agenda_rows.filter(F.col("tab") == RECURRING_TAB)
        .selectExpr(
            "*",
            "name AS label",
            "CAST(NULL AS timestamp_ntz) AS event_ts",
            "0 AS tab_no",
        )
        .selectExpr(_ITEM)
        .agg(F.collect_list("item"))
        .scalar()
    )
    requested_days = agenda_rows.sparkSession.tvf.explode(date_array(days)).toDF("day")
    intros = [F.lit(intro) for intro in settings.wording.agenda_intros]
    intro = pick_phrase(intros, "day", F.lit("intro"))
    return (
        event_items.unionByName(requested_days, allowMissingColumns=True)
        .groupBy("day")
        .agg(F.collect_list("item").alias("items"))
        .withColumn("items", F.sort_array(F.concat("items", recurring_items)))
        .selectExpr(
            "day", "bigint(size(items)) AS items", f"{_ITEM_LINES} AS item_lines"
        )
        .withColumn("agenda", F.concat_ws("\n", intro, "item_lines", F.lit("")))
    )


def agenda_text(agenda_rows: DataFrame, settings: Settings) -> str:
    """Render the agenda for ``settings.as_of`` as a string for reuse across messages."""
    return render_agendas(agenda_rows, [settings.as_of], settings).first().agenda
