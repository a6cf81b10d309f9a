"""Scratch space and file system helpers for storage shared by all executors."""

from __future__ import annotations

import logging
import tempfile
import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortflow.session import is_local, temporary_options

logger = logging.getLogger(__name__)

# Maps each shared folder to this process's scratch folder within it.
_own_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside this process's scratch folder."""
    root = shared_folder(spark)
    scratch_folder = _own_folders.setdefault(root, f"{root}/cohortflow-{uuid4().hex}")
    return f"{scratch_folder}/{label}-{uuid4().hex[:12]}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` in ``output_dir``, or a scratch path if unset (a trial run)."""
    return (
        f"{output_dir.rstrip('/')}/{name}" if output_dir else scratch_path(spark, name)
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that scans it.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size
    statistics, so a join broadcasts the data only if it fits the session's broadcast threshold.
    Above that threshold the join input is a plain scan, so AQE can split skewed partitions, which
    it cannot do when the join reads directly from an aggregate on the same key.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    start_time = time.monotonic()
    rows.write.parquet(path)
    logger.info("computed %s in %.1f s", label, time.monotonic() - start_time)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_free_shuffle(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, but clean up shuffle files as soon as the table is written.

    A job with several shuffle-heavy passes then needs local disk for only one at a time.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with temporary_options(rows.sparkSession, cleanup_conf):
        return materialize(rows, label)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folders, invalidating any DataFrames that read from them."""
    while _own_folders:
        _, scratch_folder = _own_folders.popitem()
        remove_temp_folder(spark, scratch_folder)


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Only for randomly named folders the caller wrote in this run."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, on any file system that Spark supports."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
