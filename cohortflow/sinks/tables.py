"""Parquet tables that remain readable after a partial write.

Each write goes to its own folder, ``batch=<number>-<kind>-<id>``, and is committed only once Spark
writes the ``_SUCCESS`` marker. A ``full`` batch supersedes all earlier batches, a ``since<n>``
batch supersedes those numbered ``n`` onwards, and an ``added`` batch only appends. Files are never
overwritten, so a job can safely read from and write to the same table. Concurrent writers are not
supported.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.operators.upsert import conditional_upsert
from cohortflow.storage import matching_paths, remove_temp_folder


class Batch(NamedTuple):
    """A single write, covering batch numbers ``first`` through its own ``number``."""

    number: int
    first: int
    path: str


class StoredTable:
    """A Parquet table stored as a folder of batches.

    Args:
        schema: The table schema. Required for partitioned tables; otherwise it can be inferred.
        partition_by: Columns to partition each batch by, enabling partition pruning on read.
        gather: Rebalance each batch by the partition columns first, so that not every task writes
            to every partition. Large partitions are still split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        gather: bool = False,
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by
        self._gather = gather

    def exists(self) -> bool:
        return bool(self._written())

    def batches(self) -> list[Batch]:
        """Return the active batches, oldest first, or an empty list if the table does not exist."""
        active: list[Batch] = []
        for batch in reversed(self._written()):
            if not active or batch.number < active[-1].first:
                active.append(batch)
        return active[::-1]

    def superseded(self) -> list[str]:
        """Return superseded batch paths, which the owner may delete once they have no readers."""
        committed = self._written()
        active = set(self.batches())
        return [batch.path for batch in committed if batch not in active]

    def read(self, start_batch: int = 0) -> DataFrame:
        """Read the table, optionally limited to batches numbered ``start_batch`` or higher."""
        batches = [batch for batch in self.batches() if batch.number >= start_batch]
        if not batches:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._read(batches)

    def replace(self, df: DataFrame, batch_number: int | None = None) -> None:
        """Replace the table's data and schema with those of ``df``."""
        self._write(df, "full", batch_number)
        self._schema = df.schema

    def replace_since(
        self, df: DataFrame, start_batch: int, batch_number: int | None = None
    ) -> None:
        """Replace the rows of ``read(start_batch)`` with ``df``, leaving older batches unchanged."""
        self._write(df, f"since{start_batch}", batch_number)

    def append(self, df: DataFrame, batch_number: int | None = None) -> None:
        """Append rows, matching columns by name and creating the table if it does not exist.

        Columns missing from ``df`` are filled with null. Columns not in the table raise an error.
        """
        batches = self.batches()
        if not batches:
            self.replace(df, batch_number)
            return
        table_schema = self._read(batches).schema
        unknown_columns = [
            name for name in df.columns if name not in table_schema.names
        ]
        if unknown_columns:
            raise ValueError(
                f"{self.path} has no column(s) {', '.join(unknown_columns)}"
            )
        if batch_number is not None or not df.isEmpty():
            self._write(df.to(table_schema), "added", batch_number)

    def append_new(
        self, df: DataFrame, keys: Sequence[str], within: Column | None = None
    ) -> None:
        """Append only rows whose key is not in the table, making reruns and restarts idempotent.

        ``within`` is a predicate that limits the scan of existing rows. All of ``df`` must match it.
        """
        if self.exists():
            existing_df = self.read().filter(F.lit(True) if within is None else within)
            df = df.join(existing_df, list(keys), "left_anti")
        self.append(df)

    def upsert(self, updates: DataFrame, keys: Sequence[str], condition: str) -> None:
        """Apply :func:`conditional_upsert` and write the result, including each row's ``action``."""
        existing_df = self.read().drop("action") if self.exists() else updates.limit(0)
        self.replace(conditional_upsert(existing_df, updates, keys, condition))

    def _written(self) -> list[Batch]:
        markers = matching_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return sorted(
            _parse_batch_folder(marker.removesuffix("/_SUCCESS")) for marker in markers
        )

    def _read(self, batches: Sequence[Batch]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        paths = [batch.path for batch in batches]
        if self._schema is None:
            return reader.parquet(*paths).drop("batch")
        return reader.schema(self._schema).parquet(*paths).select(*self._schema.names)

    def _write(self, df: DataFrame, kind: str, batch_number: int | None) -> Batch:
        if "batch" in df.columns:
            raise ValueError("the column name 'batch' is taken by the table's folders")
        if batch_number is None:
            batch_number = max(
                (batch.number + 1 for batch in self._written()), default=0
            )
        if self._gather:
            df = df.hint("rebalance", *self._partition_by)
        folder = f"{self.path}/batch={batch_number:08d}-{kind}-{uuid4().hex[:8]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder, partitionBy=list(self._partition_by) or None)
        return _parse_batch_folder(folder)


class SingleWriterTable(StoredTable):
    """A table that is written repeatedly by a single long-running job.

    The folder is listed once, after which batches are tracked in memory. Batches written by this
    instance are deleted once they have been superseded for ``grace_seconds``, which gives active
    readers time to finish. Batches from earlier runs are left for the owner to clean up.
    """

    def __init__(self, spark: SparkSession, path: str, grace_seconds: float):
        super().__init__(spark, path)
        self._grace_seconds = grace_seconds
        self._current = super()._written()
        self._own: set[Batch] = set()
        self._superseded_at: dict[str, float] = {}

    def _written(self) -> list[Batch]:
        return self._current

    def _write(self, df: DataFrame, kind: str, batch_number: int | None) -> Batch:
        batch = super()._write(df, kind, batch_number)
        self._own.add(batch)
        self._current.append(batch)
        self._current = self.batches()

        now = time.monotonic()
        self._superseded_at |= {
            old.path: now for old in self._own.difference(self._current)
        }
        self._own.intersection_update(self._current)
        for path, superseded_at in list(self._superseded_at.items()):
            if now - superseded_at >= self._grace_seconds:
                remove_temp_folder(self.spark, path)
                del self._superseded_at[path]
        return batch


def _parse_batch_folder(folder: str) -> Batch:
    batch_number, kind, _ = folder.rpartition("=")[2].split("-")
    start_batch = {"full": 0, "added": batch_number}.get(
        kind, kind.removeprefix("since")
    )
    return Batch(int(batch_number), int(start_batch), folder)
