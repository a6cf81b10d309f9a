"""Parquet tables partitioned by day, with per-partition overwrites."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.storage import matching_paths


def overwrite_day_partitions(
    df: DataFrame, path: str, days: Sequence[date]
) -> DataFrame:
    """Overwrite the ``as_of`` partitions for ``days`` with ``df`` and read them back.

    A requested day with no rows in ``df`` is cleared. All other partitions are unchanged.
    """
    spark = df.sparkSession
    stale_days = {day for day in days if matching_paths(spark, f"{path}/as_of={day}")}
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", "as_of"
    )
    if stale_days:
        stale_days -= {row.as_of for row in df.select("as_of").distinct().collect()}
    for day in stale_days:
        df.drop("as_of").limit(0).write.parquet(f"{path}/as_of={day}", "overwrite")
    return spark.read.schema(df.schema).parquet(path).filter(F.col("as_of").isin(*days))
