"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

    spark-submit corpus_pipeline.py <input directory> <output directory>

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, including extra columns of any name.
Null IDs, languages and sources are treated as ordinary values, texts of any length are processed
in full, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import build_session
from cohortflow.llm.corpus import read_table
from cohortflow.llm.decontamination import drop_contaminated
from cohortflow.llm.jobs import SOURCE_WEIGHTS
from cohortflow.llm.mixing import mix_sources, round_robin_weights
from cohortflow.llm.pii import redact_personal_data
from cohortflow.llm.quality_rules import drop_low_quality
from cohortflow.llm.simhash import drop_near_duplicates
from cohortflow.storage import cleanup_scratch, materialize_and_free_shuffle


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or atypical for its language.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID (nulls last) in each near-duplicate cluster.

    Null and empty texts form a single cluster. Duplicate rows are reduced to one copy.
    """
    return drop_near_duplicates(docs, shingle=4, radius=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and update ``n_chars``. Keep all rows, including nulls."""
    return _recompute_n_chars(redact_personal_data(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and truncate sources to their target weights, adding ``epoch`` and ``n_words``.

    Null and empty texts are dropped. Duplicate rows are counted separately.
    """
    return _recompute_n_chars(mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS)))


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_redaction", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="where the mix is written, as Parquet")
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.tables).write.parquet(args.output)
    finally:
        cleanup_scratch(spark)
        spark.stop()


if __name__ == "__main__":
    main()
