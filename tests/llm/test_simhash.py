"""Compare SimHash groups with a brute-force all-pairs reference. All texts are synthetic."""

import random
from collections import Counter

import pytest

from cohortflow.llm import jobs
from cohortflow.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.brute_force import find_connected_components
from tests.llm.brute_force import simhash_fingerprint, hamming_groups
from tests.llm.corpora import make_corpus, generate_prose, count_row_occurrences
from tests.support import make_df, collect_sorted_rows


def expected_groups(rows):
    fingerprints = [(doc_id, simhash_fingerprint(text)) for doc_id, text in rows]
    groups = hamming_groups({value for _, value in fingerprints}, 4)
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value]
        ]
        yield doc_id, value, min((n for n in ids if n is not None), default=None), len(
            ids
        )


def test_groups_match_brute_force_on_sample_data(spark, sample, sample_texts):
    expected = [
        (n, f"{value:016x}", *group)
        for n, value, *group in expected_groups(sample_texts)
    ]
    assert collect_sorted_rows(jobs.simhash_groups(spark, sample)) == expected


def test_groups_match_brute_force_on_edge_cases(scattered, odd_texts):
    result = near_duplicate_groups(make_corpus(scattered, odd_texts)).collect()
    unsigned = Counter((n, value % 2**64, *group) for n, value, *group in result)
    assert unsigned == Counter(expected_groups(odd_texts))


@pytest.mark.parametrize(
    "radius, bucket_variants",
    [
        (0, 10**6),
        (1, 10**6),
        (2, 1),
        (3, 3000),
        (4, 10**6),
        (4, 3000),
        (5, 10**6),
        (6, 10**6),
    ],
)
def test_connected_components_match_brute_force(spark, radius, bucket_variants):
    rng = random.Random(1)
    centres = [0, -1, *(rng.randrange(-(2**63), 2**63) for _ in range(60))]
    bits = [-(2**63), *(2**n for n in range(63))]
    values = {
        centre ^ sum(rng.sample(bits, flips))
        for centre in centres
        for flips in (0, 1, 2, 4, 5)
    }
    fingerprints = make_df(spark, "fingerprint bigint", [(value,) for value in values])
    edges = collect_sorted_rows(
        link_fingerprints(fingerprints, radius, bucket_variants)
    )
    components = {value: {value} for value in values} | find_connected_components(edges)
    assert components == hamming_groups(values, radius)


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    values = [(2**a | 2**b,) for a in range(63) for b in range(a)]
    edges = link_fingerprints(make_df(spark, "fingerprint bigint", values), 4, 10**6)
    assert len(values) - 1 <= edges.count() < 10 * len(values)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long = generate_prose(1, 5000)
    short = generate_prose(2, 100)
    null_id_text = generate_prose(3, 100)
    rows = [
        (None, long),
        (8, long),
        (7, f"{long} more"),
        (3, short),
        (3, short),
        (3, "own text"),
    ]
    rows += [(None, null_id_text), (5, None), (4, "")]
    docs = make_corpus(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert count_row_occurrences(deduplicated, "doc_id", "text") == Counter(
        [
            (7, f"{long} more"),
            (3, short),
            (3, "own text"),
            (None, null_id_text),
            (4, ""),
        ]
    )


def test_colliding_fingerprints_beyond_odd_radius_are_not_linked(spark):
    fingerprints = make_df(
        spark, "fingerprint bigint", [(0b0011,), (0b1100,), (0b111_1100,)]
    )
    assert collect_sorted_rows(link_fingerprints(fingerprints, 3, 10**6)) == [
        (0b111_1100, 0b1100)
    ]


@pytest.mark.parametrize("radius", [-1, 7])
def test_rejects_out_of_range_radius(spark, radius):
    with pytest.raises(ValueError, match="radius"):
        link_fingerprints(make_df(spark, "fingerprint bigint", []), radius, 1000)
