"""Track support requests in a stream of chat messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.plans.support.requests import IS_ANSWERED
from cohortflow.streaming.arrivals import deduplicate_stream

THREAD_KEY = ("channel_id", "ts")


def compute_request_increments(messages: DataFrame, bot_id: str) -> DataFrame:
    """Deduplicate support requests and emit count increments keyed by channel and day."""
    requests = messages.filter(F.col("bot_id") == bot_id).selectExpr(
        "channel_id", "ts", f"{IS_ANSWERED} AS is_answered"
    )
    return deduplicate_stream(requests).selectExpr(
        "channel_id",
        "to_date(ts) AS day",
        "1L AS requests",
        "bigint(is_answered) AS answered",
        "bigint(NOT is_answered) AS unanswered",
    )


def track_unmet_requests(
    messages: DataFrame, bot_id: str, wait_minutes: int
) -> DataFrame:
    """Emit requests with no reply by ``due_at``, and tombstones for those answered in time.

    Requests and replies are aggregated in per-thread state, so they can arrive out of order.
    A sentinel row with a null key holds the maximum event time in ``clock``.
    """
    roles_expr = """
        stack(
            3,
            is_request, channel_id, ts, true, NULL, NULL,
            ts > thread_ts, channel_id, thread_ts, false, ts, NULL,
            true, NULL, NULL, false, NULL, ts
        ) AS (applies, channel_id, ts, is_request, reply_at, clock)
    """
    return (
        messages.withColumn("is_request", F.col("bot_id") == bot_id)
        .selectExpr(roles_expr)
        .filter("applies")
        .groupBy(*THREAD_KEY)
        .agg(
            F.bool_or("is_request").alias("is_request"),
            F.min("reply_at").alias("first_reply_at"),
            F.max("clock").alias("clock"),
        )
        .filter("is_request OR clock IS NOT NULL")
        .withColumn("due_at", F.expr(f"ts + INTERVAL {wait_minutes} MINUTES"))
        .selectExpr(
            *THREAD_KEY,
            "due_at",
            "first_reply_at",
            "clock",
            "coalesce(first_reply_at <= due_at, false) AS withdrawn",
        )
    )


def filter_overdue_requests(unmet_requests: DataFrame) -> DataFrame:
    """Return the stored unmet requests due at or before the stream's maximum event time."""
    max_event_time = (
        unmet_requests.filter("channel_id IS NULL").agg(F.max("clock")).scalar()
    )
    return unmet_requests.filter(F.col("due_at") <= max_event_time).drop("clock")
