"""Tests for word- and byte-level substring deduplication against brute force. The texts are synthetic."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.definitions import load_sql_definitions
from cohortflow.llm import jobs, repeats
from cohortflow.llm.repeats import ShuffleConfig
from cohortflow.llm.substring_dedup import SuperKmers, remove_repeated_words
from cohortflow.llm.suffix_dedup import PrefixFreeParse, remove_repeated_bytes
from tests.llm.brute_force import deduplicate_windows, sha256, words_of
from tests.llm.corpora import make_corpus, generate_prose, count_row_occurrences
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

# With the second config, most keys are treated as hot keys and most buckets overflow.
ROUTINGS = [ShuffleConfig(), ShuffleConfig(passes=2, bucket_bytes=3000, sample=1.0)]


def expected_word_dedup(rows, window):
    deduplicated = deduplicate_windows(
        [(n, words_of(text)) for n, text in rows], window, True
    )
    return Counter(
        (n, " ".join(kept_words), len(words_of(text)))
        for (n, text), kept_words in zip(rows, deduplicated)
    )


def expected_byte_dedup(rows, length):
    encoded = [(n, (text or "").encode()) for n, text in rows]
    deduplicated = deduplicate_windows(encoded, length, False)
    return Counter(
        (n, bytes(kept_bytes), len(text))
        for (n, text), kept_bytes in zip(encoded, deduplicated)
    )


def test_word_dedup_matches_sql_definition(spark, sample):
    expected = run_sql(load_sql_definitions()["repeated_words"], sample)
    assert_same_rows(jobs.repeated_words(spark, sample).toArrow(), expected)


def test_byte_dedup_matches_brute_force_on_sample(spark, sample, sample_texts):
    result = jobs.repeated_bytes(spark, sample)
    assert collect_sorted_rows(result.drop("n_spans")) == [
        (n, size, size - len(kept_bytes), sha256(kept_bytes))
        for n, kept_bytes, size in expected_byte_dedup(sample_texts, 50)
    ]


@pytest.mark.parametrize("routing", ROUTINGS)
def test_word_dedup_matches_brute_force_on_edge_cases(scattered, odd_texts, routing):
    result = remove_repeated_words(make_corpus(scattered, odd_texts), routing=routing)
    assert count_row_occurrences(
        result, "doc_id", "text", "n_words"
    ) == expected_word_dedup(odd_texts, 20)


@pytest.mark.parametrize("routing", ROUTINGS)
def test_byte_dedup_matches_brute_force_on_edge_cases(scattered, odd_texts, routing):
    result = remove_repeated_bytes(make_corpus(scattered, odd_texts), routing=routing)
    assert count_row_occurrences(
        result, "doc_id", "kept", "n_bytes"
    ) == expected_byte_dedup(odd_texts, 50)


def test_deduplicates_short_windows_over_small_alphabet(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("ab  ", k=rng.randrange(200)))) for n in range(80)]
    word_result = remove_repeated_words(make_corpus(spark, rows), window=4, minimiser=2)
    assert count_row_occurrences(
        word_result, "doc_id", "text", "n_words"
    ) == expected_word_dedup(rows, 4)
    byte_result = remove_repeated_bytes(make_corpus(spark, rows), length=11)
    assert count_row_occurrences(
        byte_result, "doc_id", "kept", "n_bytes"
    ) == expected_byte_dedup(rows, 11)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.tuples(st.text("ab ", max_size=9), st.integers(1, 30)), max_size=4)
    )
)
def test_deduplicates_periodic_text_in_single_bucket(patterns):
    rows = [
        (n, "".join(unit * count for unit, count in runs))
        for n, runs in enumerate(patterns)
    ]
    batches = make_arrow_table(
        "doc_id bigint, text string", [*rows[::-1], *rows[:1]]
    ).to_batches(3)
    for scheme, tokenize in ((PrefixFreeParse(8), list), (SuperKmers(4, 2), words_of)):
        shuffle_batches = repeats._partition_into_buckets(
            scheme, SimpleNamespace(value=[]), 1, range(1), batches
        )
        removed = {
            (span["doc_id"], position)
            for batch in repeats._gather(
                scheme, ShuffleConfig(bucket_bytes=100), shuffle_batches
            )
            for span in batch.to_pylist()
            for position in range(span["start"], span["end"])
        }
        docs = [(n, tokenize(text)) for n, text in rows]
        deduplicated = [
            [token for k, token in enumerate(tokens) if (n, k) not in removed]
            for n, tokens in docs
        ]
        assert deduplicated == deduplicate_windows(
            docs, scheme.width, scheme.within_document
        )


def test_long_single_character_run_keeps_shuffle_size_small():
    batches = make_arrow_table(
        "doc_id bigint, text string", [(1, "a" * 1_000_000)]
    ).to_batches()
    shuffle_batches = repeats._partition_into_buckets(
        PrefixFreeParse(50), SimpleNamespace(value=[]), 1, range(1), batches
    )
    assert pa.Table.from_batches(shuffle_batches).nbytes < 1000


def test_match_requires_min_length_within_one_other_document(spark):
    text = "".join(f"{n:03}" for n in range(60))
    rows = [
        (1, text[:100]),
        (2, text[100:] * 2),
        (3, text[60:140]),
        (4, f"{text[:49]}."),
    ]
    rows += [(5, f"{text[:50]}.{text[1:51]}{text[30:80]}")]
    result = remove_repeated_bytes(make_corpus(spark, rows).coalesce(1)).filter(
        "size(removed) > 0"
    )
    assert collect_sorted_rows(result, "doc_id", "kept", "removed") == [
        (5, b".", [(0, 50), (51, 151)])
    ]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.text("ab\x00", min_size=14, max_size=60), min_size=1),
    st.integers(5, 14),
)
def test_prefix_free_parse_ranks_substrings_lexicographically(texts, length):
    texts, scheme = texts * 2, PrefixFreeParse(length)
    fragments = repeats._extract_fragments(
        scheme, scheme.cut(pa.array(texts)), np.arange(len(texts))
    )
    fragment_indices, offsets, ranks = scheme.rank(fragments)
    origins = fragments.origins[fragment_indices]
    positions = list(zip(origins["doc_id"], origins["start"] + offsets))
    assert positions == [
        (n, k) for n, text in enumerate(texts) for k in range(len(text) - length + 1)
    ]
    substrings = [texts[n][start : start + length] for n, start in positions]
    sorted_substrings = sorted(set(substrings))
    assert [sorted_substrings[n] for n in ranks] == substrings


@pytest.mark.parametrize(
    "scheme, shared",
    [
        (SuperKmers(20, 5), generate_prose(0, 18)),
        (PrefixFreeParse(50), generate_prose(0, 18)[:45]),
    ],
)
def test_duplicates_and_shared_phrases_do_not_skew_buckets(spark, scheme, shared):
    rows = [
        (n, f"{generate_prose(n, 15)} {shared} {generate_prose(n + 5000, 15)}")
        for n in range(1, 1001)
    ]
    rows += [(n, generate_prose(0, 50)) for n in range(2000, 2500)]
    texts = make_corpus(spark, rows).select("doc_id", "text")

    def get_max_bucket_fraction(hot_keys):
        batches = texts.toArrow().to_batches()
        shuffle_batches = repeats._partition_into_buckets(
            scheme, SimpleNamespace(value=hot_keys), 100, range(100), batches
        )
        bucket_sizes = Counter()
        for row in pa.Table.from_batches(shuffle_batches).to_pylist():
            bucket_sizes[row["bucket"]] += len(row["origins"]) + len(row["texts"])
        return max(bucket_sizes.values()) / bucket_sizes.total()

    hot_keys = repeats._find_hot_keys(
        texts, scheme, ShuffleConfig(bucket_bytes=10_000, sample=0.5)
    )
    assert (
        get_max_bucket_fraction(hot_keys) < 0.02 < get_max_bucket_fraction(hot_keys[:0])
    )


def test_rejects_window_shorter_than_key(spark):
    with pytest.raises(ValueError, match="minimiser"):
        remove_repeated_words(make_corpus(spark, []), window=3)
    with pytest.raises(ValueError, match="bytes long"):
        remove_repeated_bytes(make_corpus(spark, []), length=4)
