"""Tests for mixing sources to their target sizes. The texts are synthetic."""

from collections import Counter, defaultdict

import pytest

from cohortflow.llm import jobs
from cohortflow.llm.mixing import (
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.brute_force import words_of
from tests.llm.corpora import make_corpus, generate_prose, count_row_occurrences
from tests.support import collect_sorted_rows


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * budget_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def assert_exact_budgets(plan):
    rows_by_source = defaultdict(list)
    for row in plan.select(
        "source", "size", "source_size", "target", "taken"
    ).collect():
        rows_by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in rows) for name, rows in rows_by_source.items()
    }
    for name, target in expected_targets(sizes).items():
        rows = rows_by_source[name]
        assert {row.source_size for row in rows} == {sizes[name]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert sum(row.taken for row in rows) == pytest.approx(target, abs=0.501)
        epochs = [row.taken / row.size for row in rows if row.size] or [0]
        assert max(epochs) <= min(3, min(epochs) + 1)
        assert sum(epoch % 1 > 0 for epoch in epochs) <= 1


def test_sample_mix_meets_source_budgets(spark, sample, sample_texts):
    plan = jobs.source_mix(spark, sample)
    assert collect_sorted_rows(plan, "doc_id", "size") == [
        (n, len(words_of(t))) for n, t in sample_texts
    ]
    assert_exact_budgets(plan)


def test_redistributes_excess_budget_regardless_of_partitioning(
    spark, scattered, odd_texts
):
    rows = [(n, text, None, "hot") for n, text in odd_texts if n != 14]
    rows += [(n, generate_prose(n, 30), None, "hot") for n in range(100, 400)]
    rows += [
        (n, generate_prose(n, n % 40), None, [None, "Z", "é", "z"][n % 4])
        for n in range(400, 600)
    ]
    rows += [(700, "tiny source", None, "A"), (701, None, None, "")]
    plans = [
        plan_mix(make_corpus(s, rows), round_robin_weights([5, 2, 1]))
        for s in (spark, scattered)
    ]
    assert_exact_budgets(plans[1])
    assert count_row_occurrences(plans[0]) == count_row_occurrences(plans[1])
    assert count_row_occurrences(plans[0], "draw") == {("own draw",): len(rows)}


def test_mix_upsamples_documents_and_truncates_last_copy(spark):
    rows = [(1, " a\tb c d", None, "rare"), (2, "e f g h i j k l", None, "common")]
    rows += [(3, "m n o", None, "unwanted"), (4, None, None, "rare")]
    docs = make_corpus(spark, rows)
    mixed = mix_sources(docs, weights_by_name({"rare": 2, "common": 1}))
    assert mixed.columns == [*docs.columns, "epoch", "n_words"]
    assert count_row_occurrences(
        mixed, "doc_id", "epoch", "text", "n_words", "size"
    ) == Counter(
        [
            (1, 0, " a\tb c d", 4, "own size"),
            (1, 1, " a\tb c d", 4, "own size"),
            (1, 2, " a\tb", 2, "own size"),
            (2, 0, "e f g h i", 5, "own size"),
        ]
    )


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    docs = make_corpus(spark, [(1, "a b", None, "x"), (2, "c d e", None, "y")])
    plan = plan_mix(docs, round_robin_weights([9, 1]), share=10, most_epochs=2)
    assert collect_sorted_rows(plan, "doc_id", "taken") == [(1, 4), (2, 6)]


def test_cutoff_matches_cumulative_sum_over_entire_source(spark):
    docs = make_corpus(
        spark, [(n, generate_prose(n, n % 7), None, None) for n in range(700)]
    )
    plan = plan_mix(docs, weights_by_name({None: 1}), share=0.4)
    rows = sorted(
        count_row_occurrences(plan, "xxhash64(doc_id, 0L)", "size", "taken").elements()
    )
    remaining_budget, expected = 840, []
    for _, size, _ in rows:
        expected.append(min(size, remaining_budget))
        remaining_budget -= expected[-1]
    assert (len(rows), remaining_budget) == (700, 0)
    assert [taken for _, _, taken in rows] == expected
