"""Tests for the generic operators against pure-Python references, using multi-partition input."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.operators.as_of import as_of_join
from cohortflow.operators.components import connected_components
from cohortflow.operators.ordering import (
    split_into_chunks,
    add_row_numbers,
    rank_within,
    ranked_quantile,
)
from cohortflow.operators.pagerank import weighted_pagerank
from cohortflow.operators.skew import find_hot_keys
from cohortflow.operators.upsert import conditional_upsert
from tests.brute_force import find_connected_components, compute_pagerank
from tests.support import make_df, collect_sorted_rows

GROUPED_SCHEMA = "id bigint, team string, value double"


@pytest.fixture(scope="module")
def grouped_rows():
    """Return skewed rows with many ties: one large team, a null team and many small teams."""
    rng = random.Random(1)
    teams = (
        ["big"] * 150 + [None] * 9 + [f"t{n}" for n in range(1, 12) for _ in range(n)]
    )
    rng.shuffle(teams)
    return [(n, team, float(rng.randrange(12))) for n, team in enumerate(teams)]


def group_by_team(rows):
    rows_by_team = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] or "", row[2], row[0])):
        rows_by_team[row[1]].append(row)
    return rows_by_team


def test_row_numbers_are_contiguous_across_partitions(scattered, grouped_rows):
    df = make_df(scattered, GROUPED_SCHEMA, grouped_rows)
    numbered_df = add_row_numbers(df, [F.desc("value"), "id"], first=2)
    sorted_rows = sorted(grouped_rows, key=lambda row: (-row[2], row[0]))
    assert collect_sorted_rows(numbered_df) == [
        (n, *row) for n, row in enumerate(sorted_rows, start=2)
    ]


def test_rank_within_distributes_skewed_group_across_partitions(scattered):
    df = scattered.range(5000).selectExpr("id", "'everybody' AS team")
    part_files = rank_within(df, ["team"], ["id"]).inputFiles()
    assert max(scattered.read.parquet(path).count() for path in part_files) < 2000


@pytest.mark.parametrize("fraction", [0, 0.5, 0.9, 1])
def test_quantiles_are_exact(scattered, grouped_rows, fraction):
    ranked_df = rank_within(
        make_df(scattered, GROUPED_SCHEMA, grouped_rows), ["team"], ["value", "id"]
    )
    actual = dict(
        ranked_df.groupBy("team").agg(ranked_quantile("value", fraction)).collect()
    )
    values = {
        team: [row[2] for row in rows]
        for team, rows in group_by_team(grouped_rows).items()
    }
    assert actual == pytest.approx(
        {team: np.quantile(values[team], fraction) for team in values}
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5])
def test_undersized_last_chunk_is_merged_into_previous(scattered, grouped_rows, size):
    chunks = []
    for rows in group_by_team(grouped_rows).values():
        starts = [
            i for i in range(0, len(rows), size) if i == 0 or 2 * (len(rows) - i) > size
        ]
        chunks += [rows[start:end] for start, end in zip(starts, [*starts[1:], None])]
    expected = [
        (chunk_number, position, row[0])
        for chunk_number, chunk in enumerate(chunks, start=1)
        for position, row in enumerate(chunk, start=1)
    ]
    chunked_df = split_into_chunks(
        make_df(scattered, GROUPED_SCHEMA, grouped_rows),
        ["team"],
        ["value", "id"],
        size,
    )
    assert collect_sorted_rows(chunked_df, "chunk", "place", "id") == expected


def test_split_into_chunks_rejects_zero_size(spark):
    with pytest.raises(ValueError, match="at least 1"):
        split_into_chunks(make_df(spark, GROUPED_SCHEMA, []), ["team"], ["id"], 0)


@pytest.mark.parametrize("rows_per_task", [0, 150, 10_000])
def test_as_of_join_is_independent_of_hot_key_threshold(scattered, rows_per_task):
    choice = random.Random(2).choice
    timestamps = [
        datetime(1969, 12, 31, 22) + timedelta(minutes=5 * n) for n in range(150)
    ] + [None]
    keys = [1, 1, 1, 1, 2, 3, None]
    left_rows = [(n, choice([*keys, 4]), choice(timestamps)) for n in range(300)]
    right_rows = [
        (choice(keys), choice(timestamps), choice(range(3))) for _ in range(200)
    ]
    left_df = make_df(scattered, "n int, key int, asked timestamp_ntz", left_rows)
    right_df = make_df(
        scattered,
        "key int, told timestamp_ntz, value int",
        right_rows + right_rows[:50],
    )

    def get_latest_match(key, as_of):
        candidates = [
            (t, v)
            for k, t, v in right_rows
            if key and as_of and t and k == key and t <= as_of
        ]
        return max(candidates, default=(None, None))

    hot_keys = find_hot_keys(
        left_df.select("key").union(right_df.select("key")), ["key"], rows_per_task
    )
    joined_df = as_of_join(left_df, right_df, "key", "asked", "told", hot_keys)
    assert collect_sorted_rows(joined_df) == [
        (n, key, as_of, *get_latest_match(key, as_of)) for n, key, as_of in left_rows
    ]


@pytest.mark.parametrize("edges_per_merge", [1, 500_000])
def test_connected_components_handles_long_chains_and_hubs(scattered, edges_per_merge):
    rng = random.Random(3)
    chain = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, 2**62 + n) for n in range(200)),
        *((rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)),
        (5000, 5000),
        (None, 5001),
    ]
    components_df = connected_components(
        make_df(scattered, "a bigint, b bigint", edges), edges_per_merge
    )
    expected_components = find_connected_components(
        [(a, b) for a, b in edges if a is not None and a != b]
    )
    assert collect_sorted_rows(
        components_df, "vertex", "component", "component_size"
    ) == sorted(
        (vertex, min(members), len(members))
        for vertex, members in expected_components.items()
    )


@pytest.mark.parametrize("iterations", [0, 3])
def test_pagerank_redistributes_dangling_vertex_scores(scattered, iterations):
    weights = Counter(
        {("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 1, ("d", "c"): 2, ("d", ""): 2}
    )
    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranks_df = weighted_pagerank(
        make_df(scattered, "source string, target string, weight bigint", edges),
        iterations,
    )
    scores = dict(collect_sorted_rows(ranks_df, "vertex", "score"))
    assert scores == pytest.approx(compute_pagerank(weights, iterations))


def test_upsert_updates_supplied_columns_when_condition_is_true(spark):
    target_rows = [(1, 5, "one"), (2, 5, "two"), (3, None, "three"), (4, 5, "four")]
    merged_df = conditional_upsert(
        make_df(spark, "id int, score int, note string", target_rows),
        make_df(spark, "score int, id int", [(9, 1), (1, 2), (9, 3), (None, 5)]),
        ["id"],
        "incoming.score > stored.score",
    )
    assert collect_sorted_rows(merged_df) == [
        (1, 9, "one", "updated"),
        (2, 5, "two", "rejected"),
        (3, None, "three", "rejected"),
        (4, 5, "four", "untouched"),
        (5, None, None, "inserted"),
    ]


@pytest.mark.parametrize(
    "schema, updates, complaint",
    [
        ("id int, score int", [(1, 1), (1, 1)], "repeated key"),
        ("id int, score int", [(None, 1)], "null"),
        ("id int, grade int", [(1, 1)], "grade"),
    ],
)
def test_upsert_rejects_invalid_batch(spark, schema, updates, complaint):
    target_df = make_df(spark, "id int, score int", [])
    with pytest.raises(ValueError, match=complaint):
        conditional_upsert(target_df, make_df(spark, schema, updates), ["id"], "true")
