"""Chat history table, deduplicated and partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sinks.tables import StoredTable
from cohortflow.sources.chat import MESSAGE_KEY
from cohortflow.sources.schemas import SCHEMAS, to_ddl
from cohortflow.storage import materialize


class ChatHistory:
    def __init__(self, spark: SparkSession, path: str):
        schema = to_ddl({**SCHEMAS["chat_messages"], "day": "date"})
        self._table = StoredTable(
            spark, path, schema, partition_by=["day"], gather=True
        )

    def ingest(self, messages: DataFrame) -> None:
        """Append messages that are not yet stored, reading only partitions in their date range."""
        incoming = messages.distinct().withColumn("day", F.to_date("ts"))
        if not self._table.exists():
            self._table.append(incoming)
            return
        incoming = materialize(incoming, "chat-export")
        first_day, last_day = incoming.agg(F.min("day"), F.max("day")).first()
        self._table.append_new(
            incoming, MESSAGE_KEY, within=F.col("day").between(first_day, last_day)
        )

    def read(self) -> DataFrame:
        return self._table.read()
