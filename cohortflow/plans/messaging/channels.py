"""Agendas for chat channels."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.plans.agenda.daily import render_agendas
from cohortflow.settings import Settings


def days_covered(frequency: str, settings: Settings) -> list[date]:
    if frequency == "daily":
        return [settings.as_of]
    if frequency == "weekly":
        return settings.week
    raise ValueError(f"frequency must be 'daily' or 'weekly', not {frequency!r}")


def agendas_per_channel(
    channels: DataFrame, agenda_rows: DataFrame, frequency: str, settings: Settings
) -> DataFrame:
    """Return the agenda for each ``channel_id`` and covered day, excluding Q&A sessions.

    The agendas (at most seven) are rendered once and added to the channels via a scalar subquery.
    """
    agendas = render_agendas(
        agenda_rows.filter("tab <> 'Q&A'"),
        days_covered(frequency, settings),
        replace(settings, demo_room=settings.channel_demo_room),
    )
    agendas_subquery = agendas.agg(F.collect_list(F.struct("*"))).scalar()
    return (
        channels.select("channel_id")
        .distinct()
        .withColumn("agendas", agendas_subquery)
        .selectExpr("channel_id", "inline(agendas)")
    )


def staff_message(agenda_rows: DataFrame, settings: Settings) -> DataFrame:
    """Return one row with the evening's agenda between the staff ``header`` and ``reminder``."""
    header = F.lit(settings.wording.staff_header)
    reminder = F.lit(settings.wording.staff_reminder)
    return render_agendas(agenda_rows, [settings.as_of], settings).select(
        "day",
        header.alias("header"),
        "item_lines",
        reminder.alias("reminder"),
        F.concat_ws("\n", header, "agenda", F.lit(""), reminder).alias("message"),
    )
