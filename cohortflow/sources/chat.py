"""Reader for chat exports: JSON Lines with optional fields and timestamps in epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.times import from_epoch_seconds
from cohortflow.sources.schemas import SCHEMAS, to_ddl

MESSAGE_KEY = ("channel_id", "ts")

_TIMESTAMP_COLUMNS = ("ts", "thread_ts")
_EXPORT_SCHEMA = {
    **SCHEMAS["chat_messages"],
    **dict.fromkeys(_TIMESTAMP_COLUMNS, "string"),
}


def read_chat_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with the ``chat_messages`` schema. Overlapping pages may produce duplicates.

    Missing fields are null and unknown fields are ignored. A malformed record, or a message
    without a channel or timestamp, fails the query.
    """
    return (
        spark.read.json(
            path, to_ddl(_EXPORT_SCHEMA), mode="FAILFAST", recursiveFileLookup=True
        )
        .withColumns(
            {name: from_epoch_seconds(F.col(name)) for name in _TIMESTAMP_COLUMNS}
        )
        .withColumns({name: _require_non_null(name) for name in MESSAGE_KEY})
    )


def _require_non_null(name: str) -> Column:
    return F.coalesce(name, F.raise_error(F.lit(f"a chat message has no {name}")))
