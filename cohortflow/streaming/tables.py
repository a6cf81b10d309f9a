"""Merge-on-read tables with exactly-once micro-batch writes.

Each batch is stored under its batch ID, which makes retries idempotent. Batches contain only
changes and are merged on read. To keep reads fast, the newest batches are periodically compacted.
An older batch is included only once the newer ones reach half its size, so each row is rewritten a
logarithmic number of times and a few changes never trigger a full rewrite of a large table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.sinks.tables import Batch, SingleWriterTable
from cohortflow.storage import get_folder_size
from cohortflow.streaming.feeds import force_evaluation


class _LiveTable:
    """A snapshot of the table when opened, plus later writes made through this instance.

    Args:
        most_batches: Number of stored batches at which the next write triggers compaction.
        grace_seconds: How long a batch from this run remains readable after it is compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        most_batches: int = 16,
        grace_seconds: float = 6 * 3600,
    ):
        self._stored = SingleWriterTable(spark, path, grace_seconds)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = keys
        self._most_batches = most_batches

    def exists(self) -> bool:
        return self._stored.exists()

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the table as of the last stored batch, or return an empty DataFrame if none exists.

        Predicates on key columns are pushed down to the file scan. ``key_filter`` is applied to
        the stored changes before they are merged and must filter on key columns only.
        """
        if not self.exists():
            return self._stored.spark.createDataFrame([], self._schema)
        changes = key_filter(self._stored.read()) if key_filter else self._stored.read()
        return self._merge(changes, is_whole=True).select(*self._schema.names)

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        batches = self._stored.batches()
        if batches and batches[-1].number == batch_id:
            force_evaluation(changes)
        elif batches and batches[-1].number > batch_id:
            raise ValueError(f"{self._stored.path} is ahead of its stream's checkpoint")
        elif len(batches) < self._most_batches:
            self._stored.append(changes, batch_id)
        else:
            start_batch = self._oldest_worth_merging(batches)
            recent_changes = self._stored.read(start_batch.first).unionByName(changes)
            compacted_df = self._merge(
                recent_changes, is_whole=start_batch == batches[0]
            )
            self._stored.replace_since(compacted_df, start_batch.first, batch_id)

    def _oldest_worth_merging(self, batches: list[Batch]) -> Batch:
        start_batch, merged_bytes = batches[-1], 0
        for batch in reversed(batches):
            batch_bytes = get_folder_size(self._stored.spark, batch.path)
            if merged_bytes and batch_bytes > 2 * merged_bytes:
                break
            start_batch = batch
            merged_bytes = merged_bytes + batch_bytes
        return start_batch

    def _merge(self, changes: DataFrame, is_whole: bool) -> DataFrame:
        """Compact changes into an equivalent set. ``is_whole`` means no earlier changes exist."""
        return changes


class AppendOnlyTable(_LiveTable):
    """A table that retains every appended row."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._store(df, batch_id)


class KeyedTable(_LiveTable):
    """A table that retains the latest row for each key."""

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key. A row with the optional ``withdrawn`` flag set deletes its key."""
        if "withdrawn" not in df.columns:
            df = df.withColumn("withdrawn", F.lit(False))
        self._store(df.selectExpr("*", f"{batch_id}L AS changed_in"), batch_id)

    def _merge(self, changes: DataFrame, is_whole: bool) -> DataFrame:
        values = F.struct(*(name for name in changes.columns if name not in self._keys))
        latest_df = (
            changes.groupBy(*self._keys)
            .agg(F.max_by(values, "changed_in").alias("newest"))
            .select(*self._keys, "newest.*")
        )
        return latest_df.filter("NOT withdrawn") if is_whole else latest_df


class TotalsTable(_LiveTable):
    """A table that maintains running totals of all non-key columns for each key."""

    def add(self, increments: DataFrame, batch_id: int) -> None:
        self._store(self._merge(increments, is_whole=False), batch_id)

    def _merge(self, changes: DataFrame, is_whole: bool) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in changes.columns
            if name not in self._keys
        ]
        return changes.groupBy(*self._keys).agg(*sums)
