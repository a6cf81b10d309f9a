"""Shared Spark helpers for corpus operators: table reads, word patterns, row keys and SQL builders.

A corpus is any DataFrame with an integer ``doc_id`` and a string ``text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.skew import salted_join
from cohortflow.storage import materialize

# Words are separated by ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` under ``base_path``."""
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def row_key() -> Column:
    """Return a join key that identifies a document even if its ID is null or not unique."""
    return F.expr("named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))")


def filter_by_key(docs_df: DataFrame, keys_df: DataFrame, keep: bool) -> DataFrame:
    """Keep documents whose :func:`row_key` is in ``keys_df.key``, or drop them if not ``keep``."""
    keyed_df = docs_df.select(row_key().alias("key"), F.struct("*").alias("doc"))
    join_type = "left_semi" if keep else "left_anti"
    return salted_join(keyed_df, keys_df.select("key"), ["key"], join_type).select(
        "doc.*"
    )


def labelled_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    most_rows: int,
    most_bytes: int,
) -> DataFrame:
    """Sample whole labelled documents by hash, up to ``most_rows`` and ``most_bytes`` of text.

    Returns ``text``, ``label`` and ``draw``, a hash that serves as a pseudorandom sort key. Null
    IDs and labels are dropped, and an ID with multiple labels gets the highest one. Texts are
    deduplicated so that repeated copies cannot dominate a model. For the same reason, any text
    larger than half of ``most_bytes`` is skipped.
    """
    sampled_labels_df = (
        labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
    )
    examples_df = materialize(
        docs_df.selectExpr("doc_id", "coalesce(text, '') AS text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .filter(F.octet_length("text") <= most_bytes // 2)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .selectExpr("*", "xxhash64(text) AS draw", "octet_length(text) AS size"),
        "examples",
    )
    sizes = examples_df.select("draw", "size").toArrow().sort_by("draw")
    over_budget_hashes = sizes["draw"].to_numpy()[
        sizes["size"].to_numpy().cumsum() > most_bytes
    ]
    if len(over_budget_hashes):
        examples_df = examples_df.filter(F.col("draw") < int(over_budget_hashes[0]))
    return examples_df.drop("size")


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_let(body: str, **bindings: str) -> str:
    """Wrap the SQL expression ``body`` in named ``bindings``, each evaluated once, in order.

    Without a binding, an expression inlined in a lambda is re-evaluated for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_scan_sql(array_expr: str, op_template: str) -> str:
    """Build SQL for an inclusive prefix scan over an array of non-negative numbers.

    ``op_template`` is a binary operator template such as ``{} + {}``. The stride doubles at each
    step, so the scan takes O(n log n) time, whereas appending to an accumulator would take O(n^2).
    """
    steps = "sequence(0, int(log2(size(items) + 1)))"
    combined = op_template.format(
        "item", "coalesce(get(totals, place - shiftleft(1, step)), 0)"
    )
    merge_lambda = f"(totals, step) -> transform(totals, (item, place) -> {combined})"
    return sql_let(f"aggregate({steps}, items, {merge_lambda})", items=array_expr)
