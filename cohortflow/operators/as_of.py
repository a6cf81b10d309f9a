"""As-of join: match each row with the latest row of another table at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.times import time_slot


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    hot_keys: DataFrame,
    slot_minutes: int = 10,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Ties between right rows with the same timestamp are broken by taking the greatest values of
    the remaining columns. Left rows with no match, a null key or a null timestamp get nulls.

    Both sides are unioned, shuffled once and scanned in time order. To reduce skew, rows for
    ``hot_keys`` are also partitioned by time slot, which does not affect the result.
    """
    value_columns = [name for name in right.columns if name not in (key, right_time)]
    left_df = left.withColumnRenamed(left_time, "_time")
    right_df = right.dropna(subset=[key, right_time]).select(
        key,
        F.col(right_time).alias("_time"),
        F.struct(right_time, *value_columns).alias("_answer"),
    )
    if hot_keys.isEmpty():
        matched = _match_latest_right_rows(_union_by_name(left_df, right_df), [key])
    else:
        cold_df = _union_by_name(
            *(df.join(hot_keys, key, "left_anti") for df in (left_df, right_df))
        )
        slot = time_slot("_time", slot_minutes)
        hot_left_df, hot_right_df = (
            df.join(hot_keys, key, "left_semi").withColumn("_slot", slot)
            for df in (left_df, right_df)
        )
        hot_df = _union_by_name(hot_left_df, hot_right_df.distinct())
        seeded_df = _union_by_name(hot_df, _carry_forward_to_slots(hot_df, key))
        matched = _match_latest_right_rows(cold_df, [key]).unionByName(
            _match_latest_right_rows(seeded_df, [key, "_slot"]).drop("_slot")
        )
    return matched.withColumnRenamed("_time", left_time).select(
        *left.columns, "_match.*"
    )


def _union_by_name(df: DataFrame, other: DataFrame) -> DataFrame:
    return df.unionByName(other, allowMissingColumns=True)


def _match_latest_right_rows(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Return each left row with the latest preceding right row. Right rows sort first on ties."""
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_time", F.asc_nulls_last("_answer"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_right_row = F.last("_answer", ignorenulls=True).over(window)
    return df.withColumn("_match", latest_right_row).filter("_answer IS NULL")


def _carry_forward_to_slots(df: DataFrame, key: str) -> DataFrame:
    """Return the latest right row before each slot. It has no ``_time``, so it sorts first."""
    preceding_slots = (
        Window.partitionBy(key)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(key, "_slot")
        .agg(F.max("_answer").alias("_answer"))
        .withColumn("_answer", F.max("_answer").over(preceding_slots))
        .filter("_answer IS NOT NULL")
    )
