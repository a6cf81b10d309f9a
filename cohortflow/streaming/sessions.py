"""Streaming sessionization of quiz openings, with support for arbitrarily late events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import time_slot
from cohortflow.streaming.arrivals import deduplicate_stream
from cohortflow.streaming.feeds import computed_once
from cohortflow.streaming.tables import KeyedTable

SESSION_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, openings bigint"

# Including both start and end in the key lets time-range lookups skip older files.
SESSION_KEY = ("user_id", "session_start", "session_end")


def deduplicate_quiz_openings(attempts: DataFrame) -> DataFrame:
    return deduplicate_stream(
        attempts.select("user_id", "quiz_id", "landed_at").dropna()
    )


def extend_sessions(
    table: KeyedTable, openings: DataFrame, number: int, gap_minutes: int
) -> None:
    """Merge a micro-batch of new openings into the stored sessions, replacing affected sessions.

    Openings in the same ``gap_minutes`` time bucket always share a session, so they are
    pre-aggregated into one fragment per bucket. This bounds each user's window partition by the
    time span rather than the event count.
    """
    fragments = openings.groupBy("user_id", time_slot("landed_at", gap_minutes)).agg(
        F.min("landed_at").alias("session_start"),
        F.max("landed_at").alias("session_end"),
        F.count("*").alias("openings"),
    )
    fragments = fragments.selectExpr(*SESSION_KEY, "openings", "false AS is_stored")
    with computed_once(openings):
        if table.exists():
            nearby_sessions = table.read(
                lambda df: _find_nearby_sessions(df, openings, gap_minutes)
            )
            fragments = nearby_sessions.withColumn(
                "is_stored", F.lit(True)
            ).unionByName(fragments)
        table.upsert(_merge_session_fragments(fragments, gap_minutes), number)


def _find_nearby_sessions(
    sessions: DataFrame, openings: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return sessions within ``gap_minutes`` of the time range of their user's ``openings``."""
    time_bounds = [
        F.expr(f"min(landed_at) - INTERVAL {gap_minutes} MINUTES AS earliest"),
        F.expr(f"max(landed_at) + INTERVAL {gap_minutes} MINUTES AS latest"),
    ]
    user_bounds = openings.groupBy(F.col("user_id").alias("opener")).agg(*time_bounds)
    join_condition = F.expr(
        "user_id = opener AND session_end >= earliest AND session_start <= latest"
    )
    recent_sessions = sessions.filter(
        F.col("session_end") >= openings.agg(time_bounds[0]).scalar()
    )
    return recent_sessions.join(user_bounds, join_condition, "left_semi")


def _merge_session_fragments(fragments: DataFrame, gap_minutes: int) -> DataFrame:
    """Return sessions containing a new fragment, plus tombstones for superseded sessions."""
    user_window = "PARTITION BY user_id ORDER BY session_start, is_stored"
    prev_max_end = f"max(session_end) OVER ({user_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    over_session = "OVER (PARTITION BY user_id, session_no)"
    return (
        fragments.selectExpr(
            "*",
            f"coalesce(session_start > {prev_max_end} + INTERVAL {gap_minutes} MINUTES, true) AS opens",
        )
        .selectExpr("*", f"count_if(opens) OVER ({user_window}) AS session_no")
        .selectExpr(
            "*",
            f"min(session_start) {over_session} AS new_start",
            f"max(session_end) {over_session} AS new_end",
            f"sum(openings) {over_session} AS new_openings",
            f"bool_and(is_stored) {over_session} AS is_unchanged",
        )
        .filter("NOT is_unchanged")
        .selectExpr(
            "user_id",
            """
            stack(
                2,
                new_start, new_end, new_openings, false, opens,
                session_start, session_end, openings, true,
                is_stored AND (session_start <> new_start OR session_end <> new_end)
            ) AS (session_start, session_end, openings, withdrawn, is_change)
            """,
        )
        .filter("is_change")
        .drop("is_change")
    )
