"""Streaming sources for course tables and helpers for ``foreachBatch`` queries."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortflow.session import is_local, temporary_options
from cohortflow.sinks.tables import StoredTable
from cohortflow.sources.course import Course
from cohortflow.sources.schemas import SCHEMAS, to_ddl
from cohortflow.storage import matching_paths

BatchHandler = Callable[[DataFrame, int], None]

_FILES_PER_BATCH = 1000
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_query_start_lock = threading.Lock()


def read_inbox_stream(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int = _FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox`` using the schema of ``table``.

    Names starting with a dot or an underscore are ignored. Any other non-Parquet file fails the
    stream. Hive-style partition columns are rejected: the files must contain every column.
    """
    if not matching_paths(spark, inbox):
        raise FileNotFoundError(f"there is no folder {inbox}")
    partition_glob = "{{{}}}=*".format(",".join(SCHEMAS[table]))
    if any(
        matching_paths(spark, f"{inbox}/{'*/' * depth}{partition_glob}")
        for depth in range(3)
    ):
        raise ValueError(
            f"the files below {inbox} must hold all columns of {table} themselves"
        )
    # By default, Spark skips files more than a week older than the newest file.
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table])).option(
        "maxFileAge", "36500d"
    )
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    # Use a glob rather than a directory path so the query can resume from a different directory.
    return reader.parquet(f"{inbox}/[^._]*")


def replay_table(
    course: Course, table: str, replay_dir: str, min_batches: int = 3
) -> DataFrame:
    """Replay a stored table in at least ``min_batches`` batches. Later runs stream only new data.

    A directory with enough Parquet files is streamed in place. Any other table is first staged
    under ``replay_dir``, and later runs copy only the rows that are not yet staged.
    """
    df = course.table(table)
    location = course.location(table)
    num_files = len(df.inputFiles())
    if location and num_files >= min_batches and _files_match_schema(location, df):
        _require_unchanged_files(course.spark, location, f"{replay_dir}/files")
    else:
        location, num_files = _copy_new_rows(df, replay_dir, min_batches)
    return read_inbox_stream(
        course.spark,
        location,
        table,
        min(max(1, num_files // min_batches), _FILES_PER_BATCH),
    )


def start_foreach_batch(
    changes: DataFrame,
    checkpoint_dir: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's updated rows and batch ID.

    The query stops after processing all available data, unless a trigger ``interval`` such as
    ``"1 minute"`` is set. After a restart, ``handler`` may receive the last batch again.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(handler)
        .trigger(**trigger)
    )
    with _state_defaults(changes.sparkSession):
        return writer.start(checkpointLocation=checkpoint_dir)


def force_evaluation(batch: DataFrame) -> None:
    """Evaluate every row of a batch. Spark commits state only for fully consumed batches."""
    batch.write.format("noop").mode("append").save()


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[None]:
    """Eagerly cache a batch so state is updated once, even with repeated or partial reads."""
    force_evaluation(batch.persist())
    try:
        yield
    finally:
        batch.unpersist()


def _files_match_schema(location: str, df: DataFrame) -> bool:
    """Check that the files have all columns and types of ``df`` without partition discovery."""
    raw_df = df.sparkSession.read.parquet(location, recursiveFileLookup=True)
    return set(df.dtypes) <= set(raw_df.dtypes)


def _require_unchanged_files(
    spark: SparkSession, location: str, manifest_path: str
) -> None:
    """Raise if a previously seen file has changed, and add new files to the manifest.

    The file source tracks files by path, so it would never reprocess a modified file.
    """
    listing = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    files = listing.select("path", "length", "modificationTime")
    manifest = StoredTable(spark, manifest_path)
    if manifest.exists():
        files = files.subtract(manifest.read())
        if modified_file := files.join(manifest.read(), "path", "left_semi").first():
            raise ValueError(
                f"{modified_file.path} has changed since it was streamed; rename it"
            )
    manifest.append(files)


def _copy_new_rows(df: DataFrame, replay_dir: str, min_batches: int) -> tuple[str, int]:
    """Stage rows not yet copied. Return a glob for all completed copies and their file count."""
    spark = df.sparkSession

    def list_completed_copies() -> list[str]:
        markers = matching_paths(spark, f"{replay_dir}/copy-*/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]

    existing_copies = list_completed_copies()
    if existing_copies:
        df = df.subtract(spark.read.schema(df.schema).parquet(*existing_copies))
    row_count = df.count()
    if row_count or not existing_copies:
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(row_count / min_batches)
        )
        writer.parquet(f"{replay_dir}/copy-{uuid4().hex}")
    copies_glob = f"{replay_dir}/{{{','.join(path.rpartition('/')[2] for path in list_completed_copies())}}}"
    return copies_glob, len(
        spark.read.schema(df.schema).parquet(copies_glob).inputFiles()
    )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset state store options to a query started in this block.

    RocksDB allows state larger than the heap. Each shuffle partition has its own state store, so
    one partition per core is enough in local mode.
    """
    defaults = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock:
        unset_options = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        with temporary_options(spark, unset_options):
            yield
