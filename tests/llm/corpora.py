"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names that collide with the operators' internal columns and variables.
COLLIDING_COLUMNS = (
    "before doc draw ends found key kind left n rest row size SPANS value words".split()
)

_COMMON_WORDS = "the of and to a in is it that was for on with as by at".split()
_SYLLABLES = "ba ce di fo gu ha je ki lo mu né pa ré si tö vu".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random sentences in which about a third of the words are stop words."""
    rng = random.Random(seed)
    words = []
    for position in range(num_words):
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 1 / 3 else rare_word
        words.append({0: word.capitalize(), 11: f"{word}."}.get(position % 12, word))
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build edge cases: null and extreme IDs; empty, periodic and very long texts; duplicates."""
    passage = generate_prose(1, 70)
    long_text = generate_prose(2, 60_000)
    return [
        (-(2**63), passage),
        (2**63 - 1, passage),
        (None, passage),
        (None, generate_prose(3, 80)),
        (None, None),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "ONE two\xa0THREE Été"),
        *[(6, f"{generate_prose(4, 60)}\n\n{passage}")] * 2,
        (7, passage.replace(" ", " \t\n")),
        (8, "la " * 300),
        (9, "la " * 200 + "fin"),
        (10, "a" * 5000),
        (11, "a" * 60 + "\x00" * 60),
        (12, "\x00" * 70 + "😀é" * 40),
        (13, "é😀" * 40 + "\nsame line\nsame line\n \n \n# * $ % & | < >"),
        (14, long_text),
        (15, f"{generate_prose(3, 80)} {long_text[200_000:201_000]}"),
    ]


def make_corpus(
    spark: SparkSession, rows: list[tuple], add_colliding_columns: bool = True
) -> DataFrame:
    """Build a three-partition DataFrame of ``(doc_id, text, lang, source)``, with optional extra columns."""
    docs = make_df(
        spark, "doc_id bigint, text string, lang string, source string", rows
    )
    extra_columns = {
        name: F.lit(f"own {name}")
        for name in COLLIDING_COLUMNS
        if add_colliding_columns
    }
    return docs.repartition(3).withColumns(extra_columns)


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(tuple(row) for row in df.selectExpr(*columns or ["*"]).collect())
