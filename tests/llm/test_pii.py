"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from cohortflow.llm import jobs
from cohortflow.llm.pii import (
    CERTAIN_KINDS,
    estimate_reliabilities,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.brute_force import find_high_confidence_pii_spans, sha256
from tests.llm.corpora import make_corpus, count_row_occurrences
from tests.support import collect_sorted_rows

# Synthetic test data: none of these values are real PII or working credentials.
REDACTION_CASES = {
    "😀 a@b.example, é 10.0.0.1.": "😀 [EMAIL], é [IP].",
    "pay 4111 1111-1111 1111 or call +1 (202) 555-0143": "pay [CARD] or call [PHONE]",
    "x 4111111111111111@b.example y": "x [EMAIL] y",
    "call (202) 555-0143 today": "call [LOCAL_PHONE] today",
    "mail kim [at] b [dot] example.": "mail [SPELLED_EMAIL].",
    "ssn: 219-09-9999": "ssn: [NATIONAL_ID]",
    "to IBAN GB82 WEST 1234 5698 7654 32 please": "to IBAN [BANK_ACCOUNT] please",
    "was born on 1990-04-12 there": "was born on [BIRTH_DATE] there",
    "lives at 12 Quince Street now": "lives at [ADDRESS] now",
    'token = "0a1b2c3d4e5f6a7b8c9d0e1f2a3b"': 'token = "[SECRET]"',
    "Dear Zorba Quill, meet Maria Ostrel.": "Dear [NAME], meet [NAME].",
}
NON_PII_TEXTS = [
    None,
    "",
    "Licensed under the Apache License, Version 2.0.",
    "commit 0a1b2c3d4e5f6a7b8c9d0e1f2a3b of 2021-04-12",
    "order 4111111111111112 went to 300.1.1.1 by Northern Freight",
]


def test_sample_spans_match_brute_force(spark, sample, sample_texts):
    rows = collect_sorted_rows(jobs.personal_data_spans(spark, sample))
    assert len(rows) == len(sample_texts)
    for (*row, all_spans), (doc_id, text) in zip(rows, sample_texts):
        spans = find_high_confidence_pii_spans(text)
        serialized_spans = ["{}:{}:{}".format(*span) for span in spans]
        counts = Counter(kind for kind, _, _ in spans)
        assert row == [
            doc_id,
            *(counts[kind] for kind in CERTAIN_KINDS),
            sha256(",".join(serialized_spans)),
        ]
        assert set(serialized_spans) <= set(all_spans.split(","))


def test_high_confidence_spans_match_brute_force_on_edge_case_and_random_texts(
    scattered, odd_texts
):
    rng = random.Random(2)
    fragments = [
        *"a@.+-_ (é😀\n",
        "1",
        "255",
        "0256",
        "0255.",
        "4111",
        "1.2.",
        "b.c",
        "0" * 6,
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "7" * 50_000,
        f"a@b{'.c' * 20_000}",
        "a@b.c " * 5000,
    ]
    rows = [*odd_texts, *enumerate(texts, start=100)]
    actual = (
        find_personal_data(make_corpus(scattered, rows))
        .select("text", "spans", "value")
        .collect()
    )
    assert len(actual) == len(rows)
    for text, spans, passthrough in actual:
        assert [
            span[:3] for span in spans if span.kind in CERTAIN_KINDS
        ] == find_high_confidence_pii_spans(text)
        assert passthrough == "own value"


def test_redacts_pii_and_preserves_other_text(spark):
    texts = [*REDACTION_CASES, *NON_PII_TEXTS, *REDACTION_CASES]
    docs = make_corpus(spark, [(None, text) for text in texts])
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert count_row_occurrences(redacted, "text") == Counter(
        (REDACTION_CASES.get(text, text),) for text in texts
    )


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(3)
    reliabilities = np.array([0.95, 0.8, 0.65])
    true_labels = rng.choice([-1, 1], size=(50_000, 1))
    votes = np.where(rng.random((50_000, 3)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random((50_000, 3)) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, posteriors = estimate_reliabilities(
        patterns, counts, np.full(len(counts), np.nan)
    )
    assert estimated == pytest.approx(reliabilities, abs=0.02)
    assert posteriors[patterns.tolist().index([1, -1, -1])] > 0.5
