"""Row numbers, ranks, quantiles and chunks over groups that are too large for one task.

A window function processes a whole group in one task. These operators instead range-partition the
rows, number them within each partition, and add the row count of the preceding partitions as an
offset. A group may span any number of partitions, so a skewed group costs no more than many small
ones. Every ``order`` must end in a unique key: this makes the result deterministic and lets
partition boundaries split runs of otherwise tied rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.storage import materialize

SortOrder = Sequence[Column | str]


class _SortedPartitions:
    """A DataFrame materialized as sorted range partitions.

    ``rows`` includes the partition ID, ``_slice``, and the 1-based global ``position``.
    """

    def __init__(self, df: DataFrame, order: SortOrder):
        # Range boundaries are sampled, so materialize the result to keep them stable. The lower
        # 33 bits of monotonically_increasing_id() hold the row's index within its partition.
        sorted_df = materialize(
            df.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .selectExpr(
                "*",
                "spark_partition_id() AS _slice",
                f"monotonically_increasing_id() % {2**33} + 1 AS position",
            ),
            "sorted",
        )
        self._is_single = len(sorted_df.inputFiles()) <= 1
        self.rows = sorted_df.withColumn(
            "position", F.col("position") + self.earlier_total(sorted_df, F.lit(1))
        )

    def earlier_total(self, df: DataFrame, weight: Column) -> Column:
        """Return the sum of ``weight`` over all partitions of ``df`` before the current ``_slice``.

        Only one value per shuffle partition is collected to the driver, regardless of row count.
        """
        if self._is_single:
            return F.lit(0)
        totals = dict(df.groupBy("_slice").agg(F.sum(weight)).collect())
        offsets = accumulate(
            (totals.get(n, 0) for n in range(max(totals, default=0))), initial=0
        )
        return F.expr(
            "array({})[_slice]".format(", ".join(f"{offset}L" for offset in offsets))
        )

    def groups(self, keys: Sequence[str]) -> DataFrame:
        """Return one row per group with its size, first position and partition range."""
        return self.rows.groupBy(*keys).agg(
            F.count("*").alias("group_size"),
            F.min("position").alias("_first"),
            F.min("_slice").alias("_slice"),
            F.max("_slice").alias("_last_slice"),
        )

    def with_groups(self, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Join the group-level columns to each row and add ``rank_in_group``.

        The partition ID is part of the join key, which spreads a large group over many tasks.
        """
        group_key = F.struct(*keys).alias("_group")
        stat_columns = [
            name
            for name in groups.columns
            if name not in (*keys, "_slice", "_last_slice")
        ]
        replicated_groups = groups.select(
            group_key,
            F.expr("explode(sequence(_slice, _last_slice)) AS _slice"),
            *stat_columns,
        )
        return (
            self.rows.select("*", group_key)
            .join(replicated_groups, ["_group", "_slice"])
            .withColumn("rank_in_group", F.expr("position - _first + 1"))
            .drop("_group", "_slice", "_first")
        )


def add_row_numbers(
    df: DataFrame, order: SortOrder, name: str = "row_no", first: int = 1
) -> DataFrame:
    """Add a column of consecutive row numbers in the given order, starting at ``first``."""
    numbered = _SortedPartitions(df, order).rows
    return numbered.select((F.col("position") + (first - 1)).alias(name), *df.columns)


def rank_within(df: DataFrame, groups: Sequence[str], order: SortOrder) -> DataFrame:
    """Add ``group_size`` and a 1-based ``rank_in_group`` in the given order."""
    partitions = _SortedPartitions(df, [*groups, *order])
    return partitions.with_groups(partitions.groups(groups), groups).drop("position")


def ranked_quantile(value: str, fraction: float) -> Column:
    """Aggregate rows from :func:`rank_within`, ordered by ``value``, into an exact quantile.

    Interpolates linearly like ``percentile``, but buffers only two values per group.
    """
    index = f"{float(fraction)}D * (group_size - 1)"
    lower = f"max(IF(rank_in_group - 1 = floor({index}), {value}, NULL))"
    upper = f"max(IF(rank_in_group - 1 = ceil({index}), {value}, NULL))"
    weight = f"max(IF({value} IS NOT NULL, {index} - floor({index}), NULL))"
    return F.expr(f"{lower} + ({upper} - {lower}) * {weight}")


def chunk_count(group_size: str, size: int) -> Column:
    """Return the number of chunks that :func:`split_into_chunks` creates for a non-empty group."""
    return F.expr(f"greatest(1, ({group_size} + {(size - 1) // 2}) DIV {size})")


def split_into_chunks(
    df: DataFrame,
    groups: Sequence[str],
    order: SortOrder,
    size: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Split each ordered group into consecutive chunks of ``size`` rows.

    A final chunk that is at most half full is merged into the previous one, if there is one.

    Adds ``group_size`` and these 1-based columns: ``chunk``, numbered consecutively across groups
    in ascending order and restarting for each value of ``scope``; ``chunk_in_group``; ``place``,
    the row number within the chunk; ``rank_in_group``; and ``position``, the global row number.
    """
    if size < 1:
        raise ValueError(f"chunk size must be at least 1, not {size}")
    keys = [*scope, *groups]
    partitions = _SortedPartitions(df, [*keys, *order])
    stats = partitions.groups(keys)

    num_chunks = chunk_count("group_size", size)
    local_offset = (
        F.sum(num_chunks).over(Window.partitionBy("_slice").orderBy("_first"))
        - num_chunks
    )
    stats = stats.withColumn(
        "_before", partitions.earlier_total(stats, num_chunks) + local_offset
    )
    if scope:
        scope_offsets = stats.groupBy(*scope).agg(F.min("_before").alias("_start"))
        stats = (
            stats.join(materialize(scope_offsets, "scope-starts"), list(scope))
            .withColumn("_before", F.expr("_before - _start"))
            .drop("_start")
        )

    unmerged_chunk = F.expr(f"(rank_in_group - 1) DIV {size} + 1")
    return (
        partitions.with_groups(stats, keys)
        .withColumn("chunk_in_group", F.least(unmerged_chunk, num_chunks))
        .selectExpr(
            "* EXCEPT (_before)",
            "_before + chunk_in_group AS chunk",
            f"int(rank_in_group - (chunk_in_group - 1) * {size}) AS place",
        )
    )
