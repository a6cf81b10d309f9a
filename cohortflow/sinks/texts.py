"""Plain-text output, partitioned by day and group."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

# Group names are free text, so they are sanitized for use in paths. The hash suffix prevents
# collisions between names that sanitize to the same value.
_GROUP_FOLDER_EXPR = """
    concat(
        left(regexp_replace(group_name, '[^A-Za-z0-9]+', '-'), 40), '.', left(md5(group_name), 16)
    ) AS group
"""


def replace_group_texts(lines: DataFrame, path: str, day: date) -> None:
    """Overwrite a day's text output from rows of ``group_name``, ``line_no`` and ``line``.

    A group's text consists of the files in ``day=<day>/group=<name>`` in file name order, which
    lets multiple tasks write a large group in parallel.
    """
    sorted_df = lines.selectExpr(_GROUP_FOLDER_EXPR, "line_no", "line").orderBy(
        "group", "line_no"
    )
    writer = sorted_df.select("group", "line").write.partitionBy("group")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(
        f"{path}/day={day}"
    )
