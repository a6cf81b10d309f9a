"""Tests for the quality rules against brute force and labels. Prose and low-quality texts are synthetic."""

import math
from collections import Counter

import pytest

from cohortflow.llm import jobs
from cohortflow.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    drop_low_quality,
)
from tests.llm.brute_force import quality_measures
from tests.llm.corpora import make_corpus, generate_prose, count_row_occurrences
from tests.support import collect_sorted_rows

MEASURE_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def jensen_shannon_distance(p_counts, q_counts):
    p, q = ([n / sum(counts) for n in counts] for counts in (p_counts, q_counts))
    terms = (x * math.log2(2 * x / (a + b)) for a, b in zip(p, q) for x in (a, b) if x)
    return math.sqrt(sum(terms) / 2)


def test_sample_results_match_brute_force_and_labels(
    spark, sample, sample_texts, sample_labels
):
    rows = collect_sorted_rows(
        jobs.quality_verdicts(spark, sample), "doc_id", *MEASURE_COLUMNS, "kept"
    )
    assert [row[:-1] for row in rows] == [
        (n, *quality_measures(text)) for n, text in sample_texts
    ]
    assert not any(failed and kept for *_, failed, kept in rows)
    predictions = [
        (n, kept) for n, *_, failed, kept in rows if n in sample_labels and not failed
    ]
    assert sum(
        kept == sample_labels[n]["quality"] for n, kept in predictions
    ) > 0.93 * len(predictions)


def test_quality_metrics_match_brute_force_on_edge_cases(scattered, odd_texts):
    rows = [*odd_texts, (20, "a b c a b c d"), (21, "a b"), (22, "x\r\nx\nx\r\n")]
    docs = make_corpus(scattered, rows)
    scored = apply_quality_rules(docs)
    assert scored.columns == [*docs.columns, "quality"]
    assert count_row_occurrences(
        scored, "doc_id", *(f"quality.{name}" for name in MEASURE_COLUMNS)
    ) == Counter((n, *quality_measures(text)) for n, text in rows)


def test_enforces_min_word_count_and_max_repetition_ratio(spark):
    words = [f"w{n}" for n in range(60)]
    texts = [words[:49], words[:50], words[:13] + words[:39], words[:13] + words[:38]]
    docs = make_corpus(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    assert collect_sorted_rows(drop_low_quality(docs), "doc_id") == [(1,), (2,)]


def test_computes_distances_from_trusted_reference(spark):
    rules = QualityRules(least_words=1, least_documents=1, common_words=2)
    trusted = make_corpus(spark, [(1, "a a b Cd1.", "en")])
    docs = make_corpus(
        spark, [(1, "b b b #", "en"), (2, "b b b #", "unknown"), (3, " ", "en")]
    )
    scored = apply_quality_rules(docs, rules, trusted)
    class_distance = pytest.approx(
        jensen_shannon_distance([6, 0, 0, 0, 1], [7, 1, 1, 1, 0])
    )
    word_distance = pytest.approx(jensen_shannon_distance([0, 3, 1], [2, 1, 1]))
    assert collect_sorted_rows(
        scored, "doc_id", "quality.class_distance", "quality.word_distance"
    ) == [
        (1, class_distance, word_distance),
        (2, class_distance, None),
        (3, None, None),
    ]


@pytest.mark.parametrize("lang", ["en", None])
def test_drops_low_quality_text_and_keeps_prose(spark, lang):
    words = generate_prose(99, 600).split()
    low_quality_texts = [
        " | ".join(words),
        " ".join(words).upper(),
        " ".join(map(str, range(600))),
    ]
    low_quality_texts.append(" ".join(word for word in words if len(word) > 4))
    prose_rows = [(n, generate_prose(n, 50 + 20 * n), lang) for n in range(30)]
    docs = make_corpus(
        spark,
        [
            *prose_rows,
            prose_rows[0],
            *((100, text, lang) for text in low_quality_texts),
        ],
    )
    filtered = drop_low_quality(docs)
    assert count_row_occurrences(filtered) == count_row_occurrences(
        docs.filter("doc_id < 100")
    )
    assert (
        filtered._jdf.queryExecution().optimizedPlan().toString().count("find_in_set")
        == 1
    )


def test_rare_language_scores_are_independent_of_corpus_size(spark):
    rare_docs = make_corpus(
        spark, [(n, generate_prose(n, 300), "rare") for n in range(10)]
    ).select("lang", "text")
    english_docs = spark.range(101_000).selectExpr(
        "'en' AS lang", "repeat('a ', 50) AS text"
    )
    keywords = " ".join(
        word for word in generate_prose(99, 600).split() if len(word) > 4
    )
    docs = make_corpus(
        spark, [(1, generate_prose(98, 600), "rare"), (2, keywords, "rare")]
    )
    fields = (
        "doc_id",
        "quality.kept",
        "quality.class_distance",
        "quality.word_distance",
    )
    baseline = collect_sorted_rows(
        apply_quality_rules(docs, trusted=rare_docs), *fields
    )
    assert [row[:2] for row in baseline] == [(1, True), (2, False)]
    assert (
        collect_sorted_rows(
            apply_quality_rules(docs, trusted=rare_docs.union(english_docs)), *fields
        )
        == baseline
    )


def test_joins_references_above_broadcast_threshold_for_every_language(scattered):
    docs = make_corpus(
        scattered,
        [(n, generate_prose(n, 80), ["en", "de", None][n % 3]) for n in range(30)],
    )
    scored = apply_quality_rules(docs)
    assert (
        scored._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("BroadcastHashJoin")
        == 0
    )
    assert count_row_occurrences(scored, "quality.word_distance IS NOT NULL") == {
        (True,): 30
    }
