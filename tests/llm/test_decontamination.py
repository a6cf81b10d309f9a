"""Tests for benchmark leak detection against an all-pairs reference. Documents and items are synthetic."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortflow.llm import decontamination, jobs
from cohortflow.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from tests.llm.brute_force import find_contaminated_pairs
from tests.llm.corpora import make_corpus, generate_prose, count_row_occurrences
from tests.support import make_df, collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, text string"


def test_sample_leaks_match_brute_force(spark, sample, sample_texts):
    items = pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    expected = find_contaminated_pairs(
        sample_texts, [(item["item_id"], item["text"]) for item in items]
    )
    rows = collect_sorted_rows(
        jobs.benchmark_leaks(spark, sample), "doc_id", "contaminated", "leaked_items"
    )
    assert len(rows) == len(sample_texts)
    actual = {
        (n, int(item))
        for n, contaminated, item_ids in rows
        if contaminated
        for item in item_ids.split(",")
    }
    assert actual == {leak[:2] for leak in expected} != set()


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_bytes=25_000)]
)
def test_detects_items_of_any_length_at_overlap_threshold(scattered, odd_texts, search):
    items = [
        (n, generate_prose(100 + n, num_words))
        for n, num_words in enumerate([5, 6, 9, 14, 24, 54, 304] * 6)
    ]
    rows = list(odd_texts)
    for n, text in items:
        words = text.split()
        num_shingles = len(words) - 4
        min_words = 4 + -(-4 * num_shingles // 5)
        for variant, prefix in enumerate(
            (words, words[:min_words], words[: min_words - 1])
        ):
            passage = " — ".join(prefix).upper()
            rows.append(
                (
                    1000 + 3 * n + variant,
                    f"{generate_prose(n, 7 * n)} “{passage}” {generate_prose(9, 900)}",
                )
            )
    items += [
        (None, generate_prose(1, 70)),
        (50, None),
        (51, "one"),
        (52, "la " * 30),
        items[0],
    ]
    leaks = find_leaks(
        make_corpus(scattered, rows), make_df(scattered, ITEM_SCHEMA, items), search
    )
    assert count_row_occurrences(leaks) == dict.fromkeys(
        find_contaminated_pairs(rows, items), 1
    )


def test_drops_only_contaminated_rows(spark):
    item = generate_prose(1, 20)
    clean_text = generate_prose(2, 20)
    clean_rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, ""),
    ]
    docs = make_corpus(
        spark, [*clean_rows, (1, item), (None, item), (4, f"{clean_text} {item}")]
    )
    decontaminated = drop_contaminated(docs, make_df(spark, ITEM_SCHEMA, [(1, item)]))
    assert count_row_occurrences(decontaminated) == count_row_occurrences(
        make_corpus(spark, clean_rows)
    )
    assert count_row_occurrences(
        drop_contaminated(docs, make_df(spark, ITEM_SCHEMA, []))
    ) == count_row_occurrences(docs)


def test_detects_templated_items_at_overlap_threshold(spark):
    templates = [
        generate_prose(1, 12),
        generate_prose(2, 24),
        generate_prose(3, 44),
        generate_prose(4, 104),
    ]
    items = [
        (n, f"{templates[n % 4]} {generate_prose(100 + n, 20)}") for n in range(160)
    ]
    rows = [(-1 - n, template) for n, template in enumerate(templates)]
    for n, text in items:
        words = text.split()
        min_words = 4 + -(-4 * (len(words) - 4) // 5)
        for variant, prefix in enumerate((words[:min_words], words[: min_words - 1])):
            rows.append(
                (
                    2 * n + variant,
                    f"{generate_prose(500 + n, n)} {' '.join(prefix)} {generate_prose(9, 200)}",
                )
            )
    leaks = find_leaks(make_corpus(spark, rows), make_df(spark, ITEM_SCHEMA, items))
    assert count_row_occurrences(leaks) == dict.fromkeys(
        find_contaminated_pairs(rows, items), 1
    )


def test_template_only_document_skips_item_comparisons(monkeypatch):
    template = generate_prose(1, 20)
    items = pa.array(
        [f"{template} item{n} {generate_prose(100 + n, 20)}" for n in range(500)]
    )
    index = decontamination._build_index(items, LeakSearchConfig())
    broadcast_index = SimpleNamespace(value=(pa.array(range(500)), *index))
    docs = pa.record_batch(
        {"key": [1], "text": [f"{template} {generate_prose(2, 100)}"]}
    )
    monkeypatch.setattr(
        decontamination, "_shingles", lambda *_: pytest.fail("compared")
    )
    assert (
        list(
            decontamination._scan_for_leaks(LeakSearchConfig(), broadcast_index, [docs])
        )
        == []
    )


def test_item_shorter_than_shingle_requires_full_match(spark):
    texts = ["Zebra", "red fox", "RED, fox!", "one two three", "la la la la", "?!", ""]
    items = make_df(spark, ITEM_SCHEMA, list(enumerate(texts)))
    clean_rows = [
        (1, "zebras"),
        (2, "fox red"),
        (3, "one two and three"),
        (4, "la la la"),
        (5, "?!"),
    ]
    contaminated_rows = [
        (6, "zebra"),
        (7, f"{generate_prose(1, 40)} “Red — fox” one two three"),
        (8, "la " * 9),
    ]
    docs = make_corpus(spark, clean_rows + contaminated_rows)
    expected = [(6, 0, 1.0), (7, 1, 1.0), (7, 2, 1.0), (7, 3, 1.0), (8, 4, 1.0)]
    assert count_row_occurrences(find_leaks(docs, items)) == dict.fromkeys(expected, 1)
    assert count_row_occurrences(
        drop_contaminated(docs, items)
    ) == count_row_occurrences(make_corpus(spark, clean_rows))


def test_short_item_does_not_match_across_document_boundaries():
    index = decontamination._build_index(pa.array(["red fox"]), LeakSearchConfig())
    broadcast_index = SimpleNamespace(value=(pa.array([0]), *index))
    docs = pa.record_batch({"key": [1, 2, 3], "text": ["a red", "fox b", "red fox"]})
    leak_batches = decontamination._scan_for_leaks(
        LeakSearchConfig(), broadcast_index, [docs]
    )
    assert [key for batch in leak_batches for key in batch["key"].to_pylist()] == [3]
