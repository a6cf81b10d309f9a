"""Extract support requests and build the daily digest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import fill_template, or_empty, strip_white_space
from cohortflow.functions.times import midnight, time_slot
from cohortflow.settings import Settings
from cohortflow.storage import materialize

# Any reply or non-null reactions list counts as an answer, even if the list is empty.
IS_ANSWERED = "(reactions IS NOT NULL OR latest_reply IS NOT NULL)"

# Message template for the per-channel digest.
DIGEST_TEMPLATE = (
    "From {requests} support requests: \n"
    "{answered} were answered,\n"
    "{unanswered} were not answered\n\n"
    "{waiting} are waiting for a reply"
)


def extract_distinct_requests(
    messages: DataFrame, bot_id: str, *extra_cols: Column
) -> DataFrame:
    """Return deduplicated support bot requests with their ``requester`` and ``answered`` flag.

    Requests have the format ``Name (project): problem``. The name and any ``extra_cols`` are
    extracted before deduplication to avoid shuffling the full text.
    """
    requester = strip_white_space(F.substring_index(or_empty("text"), "(", 1)).alias(
        "requester"
    )
    answered = F.expr(IS_ANSWERED).alias("answered")
    return (
        messages.filter(F.col("bot_id") == bot_id)
        .select("channel_id", "ts", requester, answered, *extra_cols)
        .distinct()
    )


def get_recent_requests(
    messages: DataFrame, settings: Settings, until: date | None = None
) -> DataFrame:
    """Return distinct requests since 00:00 yesterday and, if given, before 00:00 on ``until``."""
    recent = messages.filter(F.col("ts") >= midnight(settings.yesterday))
    if until:
        recent = recent.filter(F.col("ts") < midnight(until))
    return extract_distinct_requests(recent, settings.support_bot)


def build_channel_digests(requests: DataFrame, channels: DataFrame) -> DataFrame:
    """Count each channel's requests and list unanswered requesters in ``waiting``, newest first.

    Names are first sorted and concatenated in 15-minute buckets, so the final aggregation for a
    high-volume channel only has to sort those partial results.
    """
    bucket_totals = requests.groupBy(
        "channel_id", time_slot("ts", 15).alias("slot")
    ).agg(
        F.count("*").alias("requests"),
        F.count_if("answered").alias("answered"),
        _concat_newest_first("IF(answered, NULL, requester)", "ts").alias("waiting"),
    )
    totals = (
        bucket_totals.unionByName(
            channels.select("channel_id").distinct(), allowMissingColumns=True
        )
        .groupBy("channel_id")
        .agg(
            F.expr("coalesce(sum(requests), 0) AS requests"),
            F.expr("coalesce(sum(answered), 0) AS answered"),
            F.expr("coalesce(sum(requests - answered), 0) AS unanswered"),
            or_empty(_concat_newest_first("waiting", "slot")).alias("waiting"),
        )
    )
    return totals.withColumn(
        "digest",
        fill_template(
            DIGEST_TEMPLATE, **{name: F.col(name) for name in totals.columns}
        ),
    )


def find_frequent_requesters(requests: DataFrame, one_in: int) -> DataFrame:
    """Return non-empty requester names that account for at least ``1 / one_in`` of all requests.

    The estimates are exact counts. Partial aggregation keeps their shuffle small compared with
    the one that deduplicates messages, so an approximate sketch would save nothing.
    """
    counts = materialize(
        requests.groupBy("requester").agg(F.count("*").alias("estimated_requests")),
        "requesters",
    )
    total = counts.agg(F.sum("estimated_requests")).scalar()
    return counts.withColumn("total_requests", total).filter(
        f"requester <> '' AND estimated_requests * {one_in} >= total_requests"
    )


def _concat_newest_first(value_expr: str, time_col: str) -> Column:
    return F.expr(
        f"listagg({value_expr}, ', ') WITHIN GROUP (ORDER BY {time_col} DESC)"
    )
