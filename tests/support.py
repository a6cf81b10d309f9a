"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources.course import Course
from cohortflow.sources.schemas import SCHEMAS, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    SCHEMAS["chat_messages"]["reactions"]: pa.list_(
        pa.struct({"name": pa.string(), "count": pa.int32()})
    ),
}


def make_arrow_table(schema: str, rows: list[dict] | list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or dicts. Missing columns are null."""
    columns = (column.replace("`", "").split() for column in schema.split(", "))
    fields = pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in columns})
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of a course table."""
    schema = to_ddl(SCHEMAS[schema]) if schema in SCHEMAS else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_course(spark: SparkSession, **tables: list) -> Course:
    """Create a course from the given rows. Unspecified tables are empty."""
    return Course(spark, lambda name: make_df(spark, name, tables.get(name, [])))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls first."""
    rows = (tuple(row) for row in df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run SQL in DuckDB over a directory of course tables."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and float summation error."""
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in floats_last]
    for row, expected_row in zip(
        actual.sort_by(order).to_pylist(), expected.sort_by(order).to_pylist()
    ):
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def make_isolated_session(spark: SparkSession, options: dict[str, str]) -> SparkSession:
    """Create a session on the same SparkContext, so its options do not affect other tests."""
    session = spark.newSession()
    for name, value in options.items():
        session.conf.set(name, value)
    return session


def read_page(folder: Path) -> list[list[str]]:
    """Read a page's CSV part files in order, returning one header followed by the data rows."""
    parts = []
    for part in sorted(folder.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return parts[0][:1] + [row for part in parts for row in part[1:]]


def make_student_tables(project_sizes: dict[str, int]) -> dict[str, list]:
    """Build tables with the given number of active students per project. User IDs start at 1."""
    project_ids = [
        n for n, size in enumerate(project_sizes.values()) for _ in range(size)
    ]
    ids = range(1, len(project_ids) + 1)
    return {
        "users": [
            (n, f"first{n}", f"last{n}", None, f"{n}@x.example", f"U{n}") for n in ids
        ],
        "students": [
            (n, "enrolled", None, "June 23", datetime(2023, 6, 5)) for n in ids
        ],
        "projects": list(enumerate(project_sizes)),
        "user_projects": [(n, project, True) for n, project in zip(ids, project_ids)],
    }
