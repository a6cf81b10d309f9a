"""Column expressions for dates and times.

Timestamps are ``TIMESTAMP_NTZ`` values interpreted as UTC. They are never converted to
timezone-aware timestamps, so results do not depend on the session or system time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)
_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?\z"
_MONTH_FIRST_DATE = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})\z"
_CLOCK_TIME = r"\A([01]?[0-9]|2[0-3])([0-5][0-9])(?![0-9])"


def midnight(day: date) -> Column:
    """Return a timestamp literal for 00:00 on the given day."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def date_array(days: Iterable[date]) -> Column:
    return F.expr(
        "array({})".format(", ".join(f"DATE '{day.isoformat()}'" for day in days))
    )


def day_label(day: Column | str) -> Column:
    """Format a date as day-month-year without zero padding, such as ``2-1-2024``."""
    return F.concat_ws("-", F.dayofmonth(day), F.month(day), F.year(day))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as ``decimal(18,6)``."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(moment: Column) -> Column:
    return seconds_between(midnight(_EPOCH), moment)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds, given as a number or numeric string, to a timestamp."""
    return midnight(_EPOCH) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def time_slot(moment: Column | str, minutes: int) -> Column:
    """Return the index of a timestamp's ``minutes``-wide bucket, non-decreasing over time."""
    day_start_minutes = F.unix_date(F.to_date(moment)).cast("bigint") * 1440
    return F.floor(
        (day_start_minutes + F.hour(moment) * 60 + F.minute(moment)) / minutes
    )


def parse_sheet_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy``; return null otherwise."""
    year_first = F.when(text.rlike(_ISO_DATE), text).when(
        text.rlike(_MONTH_FIRST_DATE),
        F.regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2"),
    )
    return year_first.try_cast("timestamp_ntz")


def minute_of_day(text: Column | str) -> Column:
    """Parse a leading time like ``930`` or ``1830`` as minutes since midnight; null if invalid."""
    hours, minutes = (
        F.regexp_extract(text, _CLOCK_TIME, idx).try_cast("int") for idx in (1, 2)
    )
    return hours * 60 + minutes
