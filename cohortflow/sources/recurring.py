"""Recurring agendas: YAML files that list items with ``Name``, ``Starts`` and ``Ends`` keys."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.sources.schemas import SCHEMAS, to_ddl

RECURRING_TAB = "Recurring"

_ITEM_KEYS = ("Name", "Starts", "Ends")
_ITEM_SCHEMA = {
    "agenda_file": "string",
    "position": "int",
    "name": "string",
    "starts": "string",
    "ends": "string",
}


def read_recurring_agendas(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per agenda item under ``path``, with its 1-based ``position`` in its file.

    Values are kept as raw strings, so ``0730`` is not parsed as octal. An item with a missing key
    fails the query. Parsing runs on the executors, which must have PyYAML installed.
    """

    def parse_files(batches):
        import yaml

        loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)

        def parse_item(item: yaml.Node, label: str) -> list[str | None]:
            pairs = item.value if isinstance(item, yaml.MappingNode) else []
            fields = {
                key.value: node
                for key, node in pairs
                if isinstance(node, yaml.ScalarNode)
            }
            missing = [key for key in _ITEM_KEYS if key not in fields]
            if missing:
                raise ValueError(f"{label} lacks {', '.join(missing)}")
            nodes = (fields[key] for key in _ITEM_KEYS)
            return [
                None if node.tag.endswith(":null") else node.value for node in nodes
            ]

        for batch in batches:
            for agenda_file, text in batch.itertuples(index=False):
                items = yaml.compose(text, Loader=loader)
                if items is None:
                    continue
                if not isinstance(items, yaml.SequenceNode):
                    raise ValueError(f"{agenda_file} is not a list of agenda items")
                rows = [
                    (
                        agenda_file,
                        position,
                        *parse_item(item, f"item {position} of {agenda_file}"),
                    )
                    for position, item in enumerate(items.value, start=1)
                ]
                yield pd.DataFrame(rows, columns=list(_ITEM_SCHEMA))

    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select("_metadata.file_path", "value").mapInPandas(
        parse_files, to_ddl(_ITEM_SCHEMA)
    )


def to_agenda_rows(items: DataFrame) -> DataFrame:
    """Convert recurring agenda items to the ``agenda_rows`` schema."""
    return items.select(
        F.lit(RECURRING_TAB).alias("tab"),
        F.col("position").alias("source_row"),
        *_ITEM_KEYS,
    ).to(StructType.fromDDL(to_ddl(SCHEMAS["agenda_rows"])))
