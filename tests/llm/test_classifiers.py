"""Tests for the quality and toxicity models on held-out data. Texts and insults are synthetic."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortflow.llm import jobs
from cohortflow.llm.corpus import labelled_sample
from cohortflow.llm.quality_classifier import fit_ordinal_model, grade_documents
from cohortflow.llm.toxicity import fit_toxicity_model, maximal_segments, score_toxicity
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, generate_prose
from tests.support import make_arrow_table, make_df, collect_sorted_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def flipped(sample, sample_labels, tmp_path_factory):
    """Return the path to a copy of the sample dataset with its held-out labels inverted."""
    data_dir = tmp_path_factory.mktemp("flipped")
    (data_dir / "documents.parquet").symlink_to(Path(sample, "documents.parquet"))
    rows = [
        (n, row["quality"] ^ is_held_out(n), row["toxic"] ^ is_held_out(n))
        for n, row in sample_labels.items()
    ]
    labels = make_arrow_table("doc_id bigint, quality int, toxic int", rows)
    pq.write_table(labels, data_dir / "labels.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job, score, label",
    [
        (jobs.quality_grades, "tail_probability", "quality"),
        (jobs.toxicity_scores, "score", "toxic"),
    ],
)
def test_predicts_held_out_labels_without_label_leakage(
    spark, scattered, sample, flipped, sample_labels, job, score, label
):
    rows = collect_sorted_rows(job(spark, sample), "doc_id", "held_out", score)
    assert all(
        held_out == is_held_out(n) and 0 <= prob <= 1 for n, held_out, prob in rows
    )
    predictions = [
        (prob, sample_labels[n][label])
        for n, held_out, prob in rows
        if held_out and n in sample_labels
    ]
    assert brute_force.area_under_roc(predictions) > 0.8
    assert (
        np.mean([(prob >= 0.5) == true_label for prob, true_label in predictions]) > 0.9
    )
    assert (
        collect_sorted_rows(job(scattered, flipped), "doc_id", "held_out", score)
        == rows
    )


def test_labelled_sample_keeps_whole_distinct_texts_within_row_and_byte_limits(spark):
    docs = make_corpus(
        spark, [*((n, f"{n % 50:010}") for n in range(100)), (100, "x" * 600)]
    )
    labels = docs.selectExpr("doc_id", "1 AS toxic")
    assert (
        labelled_sample(docs, labels, "toxic", most_rows=999, most_bytes=999).count()
        == 50
    )
    assert (
        labelled_sample(docs, labels, "toxic", most_rows=999, most_bytes=75).count()
        == 7
    )
    assert labelled_sample(
        docs, labels, "toxic", most_rows=3, most_bytes=9999
    ).count() in (2, 3)


def test_ordinal_model_predicts_grades_on_four_point_scale(spark):
    def make_text(n):
        num_corrupted = (100, 30, 6, 0)[n % 4]
        return " ".join(
            w + "###" * (k < num_corrupted)
            for k, w in enumerate(generate_prose(n, 100).split())
        )

    docs = make_corpus(spark, [(n, make_text(n)) for n in range(900)])
    ratings = [*((n, n % 4) for n in range(800)), (801, None), (802, 9), (None, 1)]
    model = fit_ordinal_model(
        docs, make_df(spark, "doc_id bigint, grade int", ratings), grades=4
    )
    assert (np.diff(model.thresholds) > 0).all()
    graded = grade_documents(docs.filter("doc_id >= 800"), model, least_grade=2)
    rows = collect_sorted_rows(graded, "doc_id", "expected_grade", "tail_probability")
    assert np.mean([abs(expected_grade - n % 4) for n, expected_grade, _ in rows]) < 0.4
    assert (
        np.mean([(tail_prob > 0.5) == (n % 4 >= 2) for n, _, tail_prob in rows]) > 0.9
    )


@pytest.mark.parametrize(
    "labelled", [[], [(4, 1)], [(4, 1), (4, 0), (1, 0), (14, 0), (6, None)]]
)
def test_scores_edge_case_documents_with_few_or_no_labels(spark, odd_texts, labelled):
    docs = make_corpus(spark, odd_texts)
    labels = make_df(spark, "doc_id bigint, toxic int", labelled)
    model = fit_ordinal_model(docs, labels.toDF("doc_id", "grade"), grades=2)
    scored = score_toxicity(
        grade_documents(docs, model), fit_toxicity_model(docs, labels)
    )
    rows = collect_sorted_rows(scored, "tail_probability", "score", "words")
    assert len(rows) == len(odd_texts)
    for tail_prob, score, passthrough in rows:
        assert 0 <= tail_prob <= 1 and 0 < score < 0.5 and passthrough == "own words"


def test_finds_all_toxic_passages_in_long_text(spark):
    insults = ["zorkface", "zorkbrain", "zorkwit", "blarg"]

    def make_text(n):
        sampled_insults = random.Random(n).sample(insults, 2 * (n % 5 == 0))
        return " ".join(
            [generate_prose(n, 60), *sampled_insults, generate_prose(n + 1000, 60)]
        )

    labels = make_df(
        spark, "doc_id bigint, toxic int", [(n, int(n % 5 == 0)) for n in range(400)]
    )
    model = fit_toxicity_model(
        make_corpus(spark, [(n, make_text(n)) for n in range(400)]), labels
    )
    filler = "and so on " * 3000
    docs = make_corpus(
        spark, [(1, f"{filler} Blarg, ZORKHEAD! {filler} zorkwit a blarg"), (2, filler)]
    )
    toxic, clean = collect_sorted_rows(
        score_toxicity(docs, model), "doc_id", "score", "passages"
    )
    assert toxic[1] > 0.5 > clean[1] and clean[2] == []
    assert [passage[:3] for passage in toxic[2]] == [
        (9000, 9002, "blarg zorkhead"),
        (18002, 18005, "zorkwit a blarg"),
    ]


def test_maximal_segments_match_brute_force():
    rng = random.Random(6)
    for _ in range(300):
        scores = [rng.uniform(0, 4) if rng.random() < 0.3 else -1.0 for _ in range(40)]
        positions = [pos for pos, score in enumerate(scores) if score > 0]
        segments = maximal_segments(
            positions, [scores[pos] for pos in positions], cost=1.0
        )
        assert segments == [
            (start, end, pytest.approx(sum(scores[start:end])))
            for start, end in brute_force.maximal_segments(scores)
        ]
