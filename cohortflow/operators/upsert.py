"""Join-based upsert for table formats that do not support ``MERGE``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.storage import materialize


def conditional_upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], condition: str
) -> DataFrame:
    """Insert rows with new keys and update matched rows where ``condition`` is true.

    ``condition`` is a SQL predicate over ``stored.<column>`` (the target) and
    ``incoming.<column>`` (the updates); null is treated as false. Only columns present in
    ``updates`` are overwritten, including with nulls. The result has the target's columns plus
    ``action``: ``inserted``, ``updated``, ``rejected`` or ``untouched``.

    Raises:
        ValueError: If ``updates`` has an unknown column, a null key or a duplicate key.
    """
    unknown_columns = [name for name in updates.columns if name not in target.columns]
    if unknown_columns:
        raise ValueError(f"the table has no column(s) {', '.join(unknown_columns)}")
    updates = materialize(updates, "updates")
    _validate_keys(updates, keys)

    joined = (
        target.withColumn("_is_stored", F.lit(True))
        .alias("stored")
        .join(
            updates.withColumn("_is_incoming", F.lit(True)).alias("incoming"),
            list(keys),
            "full",
        )
    )
    action = (
        F.when(F.isnull("_is_stored"), "inserted")
        .when(F.isnull("_is_incoming"), "untouched")
        .when(F.expr(condition), "updated")
        .otherwise("rejected")
    )
    is_applied = action.isin("inserted", "updated")

    columns = []
    for field in target.schema:
        value = F.col(field.name if field.name in keys else f"stored.{field.name}")
        if field.name in updates.columns and field.name not in keys:
            value = F.when(is_applied, F.col(f"incoming.{field.name}")).otherwise(value)
        columns.append(value.cast(field.dataType).alias(field.name))
    return joined.select(*columns, action.alias("action"))


def _validate_keys(updates: DataFrame, keys: Sequence[str]) -> None:
    is_invalid = " OR ".join(["_rows > 1", *(f"`{key}` IS NULL" for key in keys)])
    invalid_row = (
        updates.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(is_invalid)
        .first()
    )
    if invalid_row:
        key = {name: invalid_row[name] for name in keys}
        raise ValueError(f"the updates hold a null or repeated key: {key}")
