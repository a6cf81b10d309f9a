"""Predict which support requests will go unanswered from their text, time and channel."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import midnight
from cohortflow.models.logistic import fit_logistic, log_odds_to_probability
from cohortflow.operators.skew import salted_join
from cohortflow.plans.support.requests import IS_ANSWERED
from cohortflow.storage import materialize

# Distinct words from the full text, plus metadata tokens that cannot collide with a word.
_TOKENS = r"""
    array_union(
        regexp_extract_all(lower(coalesce(text, '')), '[\\p{L}\\p{N}]+', 0),
        array(
            'hour:' || hour(ts),
            'part of day:' || hour(ts) DIV 4,
            'weekend:' || (weekday(ts) >= 5),
            'length:' || floor(log2(1 + length(coalesce(text, ''))))
        )
    ) AS tokens
"""
_TOKEN_PENALTY = 20.0
_CHANNEL_PENALTY = 10.0


def forecast_unanswered(
    messages: DataFrame, bot_id: str, since: date, num_features: int = 2**16
) -> DataFrame:
    """Predict the ``risk`` of each request on or after ``since``, training on earlier requests.

    All tokens are hashed into ``num_features`` buckets for a logistic regression. A per-channel
    offset, estimated from the token model's residuals, is then added to the log-odds. The offsets
    are stored in a table, so the number of channels is unbounded.
    """
    requests = (
        messages.filter(F.col("bot_id") == bot_id)
        .selectExpr("channel_id", "ts", "text", f"NOT {IS_ANSWERED} AS label")
        .distinct()
        .selectExpr("channel_id", "ts", "label", _TOKENS)
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    requests = materialize(
        hashing_tf.transform(requests).drop("tokens"), "request-features"
    )
    is_train = F.col("ts") < midnight(since)
    intercept, weights = fit_logistic(
        requests.filter(is_train), num_features, _TOKEN_PENALTY, standardize=False
    )

    weights_df = messages.sparkSession.createDataFrame(
        pa.table(
            {
                "slot": pa.array(range(num_features), "int32"),
                "weight": pa.array(weights, "double"),
            }
        )
    )
    scores_df = materialize(
        requests.withColumn("slot", F.explode(F.unwrap_udt("features")["indices"]))
        .join(weights_df.filter("weight <> 0"), "slot", "left")
        .groupBy("channel_id", "ts", F.col("label").alias("unanswered"))
        .agg((F.expr("coalesce(sum(weight), 0)") + intercept).alias("log_odds")),
        "request-scores",
    )

    base_risk = log_odds_to_probability(F.col("log_odds"))
    residual_sum = F.sum(F.col("unanswered").cast("int") - base_risk)
    offset = residual_sum / (F.sum(base_risk * (1 - base_risk)) + _CHANNEL_PENALTY)
    channel_offsets = (
        scores_df.filter(is_train).groupBy("channel_id").agg(offset.alias("shift"))
    )
    joined_df = salted_join(
        scores_df.filter(~is_train),
        materialize(channel_offsets, "channel-shifts"),
        ["channel_id"],
        "left",
    )
    risk = log_odds_to_probability(F.expr("log_odds + coalesce(shift, 0)"))
    return joined_df.select("channel_id", "ts", "unanswered", risk.alias("risk"))
