"""Jobs that run each operator on a full table in a folder and report per-row metrics and digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cohortflow.llm.chat import format_conversations, parse_conversations
from cohortflow.llm.corpus import read_table
from cohortflow.llm.decontamination import find_leaks
from cohortflow.llm.mixing import plan_mix, round_robin_weights
from cohortflow.llm.pii import CERTAIN_KINDS, find_personal_data
from cohortflow.llm.quality_classifier import fit_ordinal_model, grade_documents
from cohortflow.llm.quality_rules import apply_quality_rules
from cohortflow.llm.simhash import near_duplicate_groups
from cohortflow.llm.substring_dedup import remove_repeated_words
from cohortflow.llm.suffix_dedup import remove_repeated_bytes
from cohortflow.llm.toxicity import fit_toxicity_model, score_toxicity
from cohortflow.operators.skew import salted_join

# Weights assigned round-robin to the sources, ordered by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Hold out 20% of the documents from training for model evaluation.
_HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 5 = 0, true)"

_N_REMOVED = "aggregate(removed, 0L, (so_far, span) -> so_far + span.end - span.start) AS n_removed"


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle=4, radius=4
    )
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics and check them against its language's reference."""
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id", "quality.*"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest for ``CERTAIN_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CERTAIN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*CERTAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen 20-word sequences and report counts and a digest per document."""
    return remove_repeated_words(
        read_table(spark, folder, "documents"), window=20
    ).selectExpr("doc_id", "n_words", _N_REMOVED, "sha2(text, 256) AS kept_sha256")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte sequences seen in earlier documents and report counts and a digest per row."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        _N_REMOVED,
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade each document and flag it as ``kept`` if it is at least 50% likely to be acceptable.

    Labels map to three grades: 0 is low quality, 1 is acceptable quality but toxic, and 2 is
    acceptable quality and non-toxic.
    """
    docs = read_table(spark, folder, "documents")
    grade_sql = (
        "CASE quality WHEN 0 THEN 0 WHEN 1 THEN IF(toxic = 1, 1, 2) END AS grade"
    )
    ratings = _training_labels(spark, folder).selectExpr("doc_id", grade_sql)
    return grade_documents(docs, fit_ordinal_model(docs, ratings, grades=3)).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "expected_grade",
        "tail_probability",
        "tail_probability >= 0.5 AS kept",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    docs = read_table(spark, folder, "documents")
    leaks = (
        find_leaks(docs, read_table(spark, folder, "benchmark"))
        .groupBy("doc_id")
        .agg(
            F.max("containment").alias("most"), F.collect_set("item_id").alias("items")
        )
    )
    return salted_join(docs.select("doc_id"), leaks, ["doc_id"], "left").selectExpr(
        "doc_id",
        "most IS NOT NULL AS contaminated",
        "coalesce(most, 0D) AS containment",
        "coalesce(array_join(sort_array(items), ','), '') AS leaked_items",
    )


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Format every conversation for training, with a loss mask over the assistant's turns."""
    return format_conversations(read_table(spark, folder, "conversations"))


def chat_digests(turns: DataFrame, turns_per_part: int = 10_000) -> DataFrame:
    """Format and re-parse conversations, then hash their turns and the text included in the loss."""
    parts = parse_conversations(
        format_conversations(turns, turns_per_part=turns_per_part)
    )
    parts = parts.selectExpr(
        "conv_id",
        "part",
        "parts",
        "bigint(size(turns)) AS n_turns",
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS turns",
        "array_join(trained, '') AS loss",
        "bigint(length(text)) AS formatted_chars",
        "bigint(messages) AS n_messages",
    ).selectExpr("*", "bigint(length(loss)) AS loss_chars")
    single_part = parts.where("parts = 1").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(turns, 256) AS turns_sha256",
        "loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "n_messages",
    )
    schema = to_arrow_schema(single_part.schema.toNullable())

    def hash_incrementally(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, key=itemgetter("conv_id")):
            totals = dict.fromkeys(
                ("n_turns", "loss_chars", "formatted_chars", "n_messages"), 0
            )
            hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
            for part in conv_parts:
                totals = {name: total + part[name] for name, total in totals.items()}
                for name, hasher in hashers.items():
                    hasher.update(part[name].encode())
            digests = {
                f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
            }
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **totals, **digests}], schema
            )

    multi_part = parts.where("parts > 1").repartition("conv_id")
    sorted_parts = multi_part.sortWithinPartitions("conv_id", "part")
    return single_part.union(
        sorted_parts.mapInArrow(hash_incrementally, single_part.schema.toNullable())
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix the size of the corpus."""
    mix_plan = plan_mix(
        read_table(spark, folder, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, and count its toxic passages."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity_model(docs, _training_labels(spark, folder))
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "bigint(size(passages)) AS n_passages",
    )


def _training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(f"NOT {_HOLDOUT_CONDITION}")
