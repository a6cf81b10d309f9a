"""Response times and the reply graph for chat threads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import seconds_between
from cohortflow.operators.ordering import rank_within, ranked_quantile
from cohortflow.operators.skew import salted_join
from cohortflow.plans.support.requests import IS_ANSWERED
from cohortflow.storage import materialize


def compute_response_times(messages: DataFrame, bot_id: str) -> DataFrame:
    """Compute request and response counts and seconds to first reply, per channel and day."""
    requests = (
        messages.filter(F.col("bot_id") == bot_id)
        .groupBy("channel_id", "ts")
        .agg(F.expr(f"bool_or({IS_ANSWERED}) AS answered"))
    )
    first_replies = (
        messages.filter("ts > thread_ts")
        .groupBy("channel_id", "thread_ts")
        .agg(F.min("ts").alias("replied_at"))
        .withColumnRenamed("thread_ts", "ts")
    )
    response_times = requests.join(first_replies, ["channel_id", "ts"], "left").select(
        "channel_id",
        "ts",
        "answered",
        F.to_date("ts").alias("day"),
        F.isnotnull("replied_at").alias("replied"),
        seconds_between(F.col("ts"), F.col("replied_at")).cast("double").alias("wait"),
    )
    return (
        rank_within(
            materialize(response_times, "waits"),
            ["channel_id", "day", "replied"],
            ["wait", "ts"],
        )
        .groupBy("channel_id", "day")
        .agg(
            F.count("*").alias("requests"),
            F.count_if("answered").alias("answered"),
            F.count_if("replied").alias("replied"),
            ranked_quantile("wait", 0.5).alias("median_wait"),
            F.max("wait").alias("max_wait"),
        )
    )


def build_reply_edges(messages: DataFrame) -> DataFrame:
    """Build edges from each thread author to the users who replied, weighted by reply count."""
    posts = materialize(
        messages.filter("author_id IS NOT NULL")
        .select("channel_id", "ts", "thread_ts", "author_id")
        .distinct(),
        "posts",
    )
    parents = posts.selectExpr("channel_id", "ts AS thread_ts", "author_id AS source")
    replies = posts.selectExpr(
        "channel_id", "thread_ts", "author_id AS target"
    ).dropna()
    return (
        salted_join(replies, parents, ["channel_id", "thread_ts"])
        .filter("source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
