"""Staff-maintained lists of chat IDs, such as channels to post in or users to exclude."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.course import Course

# A text file with one ID per line, or a DataFrame with ``id`` and an optional ``list_no`` sort key.
IdList = str | DataFrame


def read_ids(spark: SparkSession, id_list: IdList) -> DataFrame:
    """Return each distinct ``id`` verbatim, with the ``list_no`` of its first occurrence.

    Empty lines and nulls are skipped. A DataFrame without ``list_no`` uses ``id`` as the sort key.
    """
    if isinstance(id_list, str):
        id_list = (
            spark.read.text(id_list, wholetext=True)
            .selectExpr(
                "_metadata.file_path",
                r"posexplode(split(value, '\r?\n')) AS (line, id)",
            )
            .filter("id <> ''")
            .selectExpr("id", "struct(file_path, line) AS list_no")
        )
    sort_key = F.min("list_no" if "list_no" in id_list.columns else "id")
    return id_list.filter("id IS NOT NULL").groupBy("id").agg(sort_key.alias("list_no"))


def read_channels(course: Course, id_list: IdList | None) -> DataFrame:
    """Return ``channel_id`` and ``list_no`` for the listed channels (default: all with messages)."""
    if id_list is None:
        id_list = course.table("chat_messages").selectExpr("channel_id AS id")
    return read_ids(course.spark, id_list).withColumnRenamed("id", "channel_id")
