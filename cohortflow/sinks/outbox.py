"""An outbox of messages for a separate sender to deliver, each queued at most once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sinks.tables import StoredTable
from cohortflow.sources.schemas import conform_to_schema, to_ddl

OUTBOX_SCHEMA = {
    "as_of": "date",
    "kind": "string",
    "recipient_key": "string",
    "channel": "string",
    "text": "string",
    "delivery_status": "string",
    "send_no": "bigint",
}


class Outbox:
    """An append-only table keyed by day, message kind and recipient."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark, path, to_ddl(OUTBOX_SCHEMA), partition_by=["as_of", "kind"]
        )

    def queue(self, messages: DataFrame, as_of: date, kind: str) -> None:
        """Queue messages, skipping recipients that already have one for this day and kind.

        ``messages`` must have one row per ``recipient_key``, with ``channel`` and ``text``.
        ``delivery_status`` defaults to ``send``. An optional ``send_no`` sets the delivery order.
        """
        literal_columns = {"as_of": F.lit(as_of), "kind": F.lit(kind)}
        for name, default in {"delivery_status": "send", "send_no": None}.items():
            if name not in messages.columns:
                literal_columns[name] = F.lit(default).cast(OUTBOX_SCHEMA[name])
        messages = conform_to_schema(
            messages.withColumns(literal_columns), OUTBOX_SCHEMA, "the outbox entries"
        )
        self._table.append_new(
            messages, ["recipient_key"], within=_matches_day_and_kind(as_of, kind)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def queued(self, as_of: date, kind: str) -> DataFrame:
        return self.read().filter(_matches_day_and_kind(as_of, kind))


def _matches_day_and_kind(as_of: date, kind: str) -> Column:
    return (F.col("as_of") == as_of) & (F.col("kind") == kind)
