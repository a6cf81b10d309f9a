"""Data skew handling: hot key detection and salted joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.session import get_shuffle_partitions
from cohortflow.storage import materialize

# A key with more rows than this is considered hot and is split across several tasks.
ROWS_PER_TASK = 500_000

# Only the N most frequent hot keys are salted. Any other key holds less than 1/N of the rows.
_MAX_SALTED_KEYS = 10_000


def find_hot_keys(df: DataFrame, keys: Sequence[str], most_rows: int) -> DataFrame:
    """Return keys with more than ``most_rows`` rows, materialized to give joins size statistics."""
    hot_keys = (
        df.groupBy(*keys).count().filter(F.col("count") > most_rows).select(*keys)
    )
    return materialize(hot_keys, "busy-keys")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size)) <= threshold


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    most_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` that has few rows per key.

    Equivalent to ``df.join(lookup, keys, how)``. A lookup within the broadcast threshold needs no
    shuffle. Otherwise, a first pass counts the rows per key. Keys with more than ``most_rows``
    rows, including null keys, are salted and their lookup rows replicated for each salt. The salt
    comes from the input partition ID, so it spreads duplicate rows and is stable across retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup's rows")
    if fits_broadcast(lookup):
        return df.join(lookup, list(keys), how)
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
    counts = df.groupBy(F.expr(key_hash)).count().filter(F.col("count") > most_rows)
    hot_keys = dict(counts.orderBy(F.desc("count")).limit(_MAX_SALTED_KEYS).collect())
    if not hot_keys:
        return df.join(lookup, list(keys), how)

    num_buckets = min(
        -(-max(hot_keys.values()) // most_rows), get_shuffle_partitions(df.sparkSession)
    )
    salts_per_key = f"IF({key_hash} IN ({', '.join(f'{value}L' for value in hot_keys)}), {num_buckets}, 1)"
    salted = df.withColumn("_salt", F.expr(f"spark_partition_id() % {salts_per_key}"))
    replicated = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {salts_per_key} - 1))")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
