"""Readers for spreadsheet tabs exported as CSV."""

from __future__ import annotations

import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.csv_files import read_csv
from cohortflow.sources.schemas import SCHEMAS, Schema, conform_to_schema
from cohortflow.storage import matching_paths

_TAB_FILE = re.compile(r".*/(\d+)-([^/]+)\.csv")

# Column headers of the event tabs. The export adds each row's number as source_row.
_SHARED_HEADINGS = ("Date", "Starts", "Ends", "Name", "Host", "Description")
EVENT_TAB_HEADINGS = {
    "Demos": (*_SHARED_HEADINGS, "Difficulty"),
    "Presentations": _SHARED_HEADINGS,
    "Q&A": (*_SHARED_HEADINGS, "Project"),
}


class Workbook:
    """A folder with one ``<number>-<tab name>.csv`` per tab, ordered by the numeric prefix."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        matches = filter(
            None, map(_TAB_FILE.fullmatch, matching_paths(spark, f"{folder}/*.csv"))
        )
        self._paths = {m[2]: m[0] for m in sorted(matches, key=lambda m: int(m[1]))}

    @property
    def tab_names(self) -> list[str]:
        return list(self._paths)

    def read_tab(self, tab: str | int, schema: Schema) -> DataFrame:
        """Read a tab by name or 0-based index. Blank string cells become empty strings."""
        name = dict(enumerate(self._paths)).get(tab, tab)
        if name not in self._paths:
            raise LookupError(
                f"{self.folder} has no tab {tab!r}, only {self.tab_names}"
            )
        return read_csv(self.spark, self._paths[name], schema).fillna("")


def read_event_tabs(workbook: Workbook) -> DataFrame:
    """Union the event tabs into the ``agenda_rows`` schema, filling missing columns with null."""
    tab_dfs = [
        workbook.read_tab(
            tab, {"source_row": "bigint", **dict.fromkeys(headings, "string")}
        )
        .withColumnRenamed("Date", "event_date")
        .withColumn("tab", F.lit(tab))
        for tab, headings in EVENT_TAB_HEADINGS.items()
    ]
    events_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tab_dfs
    )
    return conform_to_schema(events_df, SCHEMAS["agenda_rows"], workbook.folder)
