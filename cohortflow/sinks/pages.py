"""Writers for spreadsheet-style report pages, which have a header and numbered rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from cohortflow.operators.ordering import SortOrder, add_row_numbers
from cohortflow.sinks.tables import StoredTable
from cohortflow.sources.csv_files import CSV_DIALECT

# Row 1 is the header.
FIRST_DATA_ROW = 2

# Multiline CSV files are not splittable, so cap their size to keep reads parallel.
_ROWS_PER_FILE = 1_000_000


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer using the CSV dialect that ``read_csv`` expects."""
    return rows.write.mode("overwrite").options(
        **CSV_DIALECT,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_FILE,
    )


def replace_page(
    rows: DataFrame, path: str, headings: Mapping[str, str], order: SortOrder
) -> None:
    """Overwrite a CSV page with the columns in ``headings``. Empty input writes only the header.

    The page is a folder of part files. Each has a header, and the file names sort in row order.
    """
    csv_writer(rows.orderBy(*order).select(*headings).toDF(*headings.values())).csv(
        path
    )


def replace_numbered_page(
    rows: DataFrame,
    path: str,
    headings: Mapping[str, str],
    row_count: int,
    part_rows: int = 250_000,
) -> None:
    """Like :func:`replace_page`, for ``row_count`` rows with their page row number in ``row_no``.

    The partition ID is derived from ``row_no``, which avoids the sampling pass of a global sort.
    """
    num_partitions = max(-(-row_count // part_rows), 2)
    partition_id = F.expr(
        f"int((row_no - {FIRST_DATA_ROW}) * {num_partitions} DIV {max(row_count, 1)})"
    )
    sorted_df = rows.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "row_no"
    )
    csv_writer(sorted_df.select(*headings).toDF(*headings.values())).csv(path)


def append_to_page(page: StoredTable, rows: DataFrame, order: SortOrder) -> None:
    """Append rows to a page, continuing its ``page_row`` numbering.

    Each row also stores the first row number of its append in ``appended_at``.
    """
    last_row = page.read().agg(F.max("page_row")).first()[0] if page.exists() else None
    start_row = FIRST_DATA_ROW if last_row is None else last_row + 1
    appended_at = f"{start_row}L AS appended_at"
    page.append(
        add_row_numbers(rows, order, "page_row", start_row).selectExpr("*", appended_at)
    )


def compute_page_ranges(
    page: DataFrame, group_keys: Sequence[str], num_columns: int
) -> DataFrame:
    """Return the cell range that each group of rows occupies on a page, per append."""
    return (
        page.groupBy("appended_at", *group_keys)
        .agg(
            F.min("page_row").alias("first_row"),
            F.max("page_row").alias("last_row"),
            F.count("*").alias("rows_added"),
        )
        .selectExpr(
            "first_row",
            "last_row",
            *group_keys,
            "rows_added",
            "1 AS first_column",
            f"{num_columns} AS last_column",
        )
    )
