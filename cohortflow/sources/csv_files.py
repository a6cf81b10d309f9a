"""Reader for CSV files with a header, configured so that values round-trip losslessly.

Null is an empty field and an empty string is ``""``. Quotes are escaped by doubling, whitespace is
preserved, and quoted fields may contain line breaks.
"""

from __future__ import annotations

import csv
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources.schemas import Schema, to_ddl, require_columns

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, Spark would parse a bare number such as 1830 as a year.
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd[[ ]['T']HH:mm[:ss[.SSSSSSSSS]]]",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": False,
}

# Spark reads an unquoted empty field as nullValue, then converts that value to null. A sentinel
# that never occurs in the data keeps those fields null while preserving quoted empty strings.
_NULL_SENTINEL = f"blank-{uuid4().hex}"


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the declared columns from a CSV file or folder, matching them by header name.

    A missing column raises immediately. A malformed value or a header mismatch between files fails
    the query that reads it. Files without string columns are splittable across tasks.
    """
    first_line = spark.read.text(path, lineSep="\n").first()
    header = first_line.value if first_line else ""
    headings = next(csv.reader([header]), [])
    require_columns(headings, schema, path)
    if header.startswith(","):
        headings[0] = _NULL_SENTINEL

    declared_types = {name.lower(): data_type for name, data_type in schema.items()}
    file_schema = {
        heading: declared_types.get(heading.lower(), "string") for heading in headings
    }
    has_string_columns = any(
        data_type == "string" and heading not in ("", _NULL_SENTINEL)
        for heading, data_type in file_schema.items()
    )
    df = spark.read.options(**CSV_DIALECT, **_TIME_FORMATS).csv(
        path,
        to_ddl(file_schema),
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=_NULL_SENTINEL,
        multiLine=has_string_columns,
        # An explicit line separator stops carriage returns inside fields from being normalized.
        lineSep=None if header.endswith("\r") else "\n",
    )
    return df.selectExpr(*(f"`{name}`" for name in schema))
