"""Near-duplicate detection with SimHash and meet-in-the-middle ball hashing.

If two fingerprints are within Hamming distance ``r``, flipping at most ``ceil(r / 2)`` bits of
each gives a common *variant*. Every distinct fingerprint therefore emits its variants within half
the radius, the variants are shuffled, and fingerprints that collide are verified and linked.

At radius 4 a fingerprint has 2,081 variants. They are partitioned by bit prefix, and all that
share a prefix are shuffled as one row and expanded on the reduce side: 79 rows for 12 bits, and
407 for the 28 bits that tens of billions of fingerprints need. A bucket that is still too large
for one task, such as around a large near-duplicate cluster, is split on a longer prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, groupby, pairwise, repeat
from math import comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortflow.llm.arrays import HashSet, apply_text_udf, run_bounds
from cohortflow.llm.corpus import filter_by_key, row_key
from cohortflow.operators.components import (
    connected_components,
    local_connected_components,
)
from cohortflow.operators.skew import salted_join
from cohortflow.storage import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 50_000

# Beyond this radius, a fingerprint would have 679,121 variants or more.
_MAX_RADIUS = 6

# Minimum length of the variant prefix used as the bucket key. Each split adds this many bits.
_BUCKET_BITS = 8

# Once a task buffers more than this many pairs, it reduces them to one edge per fingerprint.
_PAIRS_PER_BATCH = 1_000_000


def simhash(shingle: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of ``text`` as a signed long.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    the XXH64 of more than half of the shingles, counting duplicates. A text shorter than
    ``shingle`` words forms one shingle. Null text, or text without words, has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [
            _majority_bits(text, shingle)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.packbits(bits).view("<i8"))

    return apply_text_udf(compute_fingerprints, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 4,
    radius: int = 4,
    max_bucket_variants: int = 2_000_000,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``radius`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's
    smallest id) and ``group_size`` (its row count). Other columns are ignored. Texts without words
    share fingerprint 0 and are linked like any other. Rows with null ids are included, but
    ``component_id`` is null only if every id in the group is. ``max_bucket_variants`` limits task
    memory and does not affect the result.
    """
    doc_fingerprints, members, groups = _cluster_fingerprints(
        docs, shingle, radius, max_bucket_variants
    )
    labels = salted_join(
        members.select("fingerprint", "component"), groups, ["component"]
    )
    return salted_join(doc_fingerprints, labels, ["fingerprint"]).select(
        "key.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    radius: int = 4,
    max_bucket_variants: int = 2_000_000,
) -> DataFrame:
    """Keep one row, with all its columns, from each group in :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. If it is duplicated, one copy is kept.
    """
    doc_fingerprints, _, groups = _cluster_fingerprints(
        docs, shingle, radius, max_bucket_variants
    )
    canonical_docs = filter_by_key(docs, groups.selectExpr("first AS key"), keep=True)
    if doc_fingerprints.groupBy("key").count().filter("count > 1").isEmpty():
        return canonical_docs
    docs_by_key = canonical_docs.groupBy(row_key().alias("key"))
    return docs_by_key.agg(F.first(F.struct("*")).alias("doc")).select("doc.*")


def link_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket_variants: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct ``fingerprint`` values within ``radius`` bits.

    The edges give the same connected components as the full set of close pairs. Fingerprints that
    share a variant are paired only with the one nearest to that variant. This preserves
    connectivity: at the variant midway between a close pair, both are within the radius of the
    nearest fingerprint. An edge may also represent a whole path of verified pairs.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"the radius must be 0 to {_MAX_RADIUS} bits, not {radius}")
    half = (radius + 1) // 2
    variant_count = fingerprints.count() * _hamming_ball_size(64, half)
    initial_bits = min(
        max((4 * variant_count // max_bucket_variants).bit_length(), _BUCKET_BITS), 64
    )
    pending = fingerprints.selectExpr("fingerprint", "0L AS flipped")
    bucketed_parts = []
    for fixed_bits, prefix_bits in pairwise(
        (0, *range(initial_bits, 64, _BUCKET_BITS), 64)
    ):
        pending = _expand_variants(pending, half, fixed_bits, prefix_bits)
        suffix_counts = [
            _hamming_ball_size(64 - prefix_bits, half - used_flips)
            for used_flips in range(half + 1)
        ]
        bucket_size = F.sum(F.lit(suffix_counts)[F.bit_count("flipped")]).alias("load")
        hot_buckets = (
            pending.groupBy("bucket")
            .agg(bucket_size)
            .filter(F.col("load") > max_bucket_variants)
        )
        if (
            prefix_bits == 64
            or (hot_buckets := materialize(hot_buckets, "crowded")).isEmpty()
        ):
            bucketed_parts.append(pending)
            break
        bucketed_parts.append(pending.join(hot_buckets, "bucket", "left_anti"))
        pending = pending.join(hot_buckets, "bucket", "left_semi")

    return (
        reduce(DataFrame.unionByName, bucketed_parts)
        .select("bits", "bucket", "fingerprint")
        .repartition("bits", "bucket")
        .sortWithinPartitions("bucket", "bits")
        .mapInArrow(partial(_link_buckets, radius, half), "a long, b long")
        .distinct()
    )


def _majority_bits(text: bytes, shingle: int) -> np.ndarray:
    words = text.lower().split()
    width = min(shingle, len(words))
    shingle_count = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, shingle_count, _SHINGLES_PER_BATCH):
        batch_words = words[start : start + _SHINGLES_PER_BATCH + width - 1]
        shingles = map(
            b" ".join, zip(*(batch_words[offset:] for offset in range(width)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return 2 * bit_counts > shingle_count


def _cluster_fingerprints(
    docs: DataFrame, shingle: int, radius: int, max_bucket_variants: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the fingerprint per row, component per fingerprint and ``first`` key per component."""
    if shingle < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle}")
    doc_fingerprints = materialize(
        docs.select(row_key().alias("key"), simhash(shingle).alias("fingerprint")),
        "fingerprints",
    )
    min_key = F.expr("min_by(key, (key.doc_id IS NULL, key))")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            min_key.alias("key"), F.count("*").alias("copies")
        ),
        "distinct-fingerprints",
    )
    edges = link_fingerprints(distinct_fingerprints, radius, max_bucket_variants)
    components = connected_components(edges).selectExpr(
        "vertex AS fingerprint", "component"
    )
    members = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        ),
        "members",
    )
    groups = members.groupBy("component").agg(
        min_key.alias("first"), F.sum("copies").alias("group_size")
    )
    return doc_fingerprints, members, materialize(groups, "groups")


def _hamming_ball_size(num_bits: int, max_flips: int) -> int:
    return sum(comb(num_bits, count) for count in range(max_flips + 1))


def _bit_flip_masks(positions: range, max_flips: int) -> list[int]:
    """Return all XOR masks that flip at most ``max_flips`` of the given bit positions."""
    subsets = (
        subset
        for count in range(max_flips + 1)
        for subset in combinations(positions, count)
    )
    return [sum(1 << bit for bit in subset) for subset in subsets]


def _expand_variants(
    variants: DataFrame, half: int, fixed_bits: int, prefix_bits: int
) -> DataFrame:
    """Extend variant prefixes from ``fixed_bits`` to ``prefix_bits`` bits, one row per prefix."""
    mask_arrays = []
    for used_flips in range(half + 1):
        masks = np.array(
            _bit_flip_masks(
                range(64 - prefix_bits, 64 - fixed_bits), half - used_flips
            ),
            np.uint64,
        )
        mask_arrays.append(
            f"array({', '.join(f'{mask}L' for mask in masks.view(np.int64))})"
        )
    extra_flips_sql = (
        f"explode(array({', '.join(mask_arrays)})[bit_count(flipped)]) AS more"
    )
    return variants.selectExpr("fingerprint", "flipped", extra_flips_sql).selectExpr(
        "fingerprint",
        "flipped | more AS flipped",
        f"shiftrightunsigned(fingerprint ^ (flipped | more), {64 - prefix_bits}) AS bucket",
        f"{prefix_bits} AS bits",
    )


def _link_buckets(
    radius: int, half: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify the candidate pairs in each bucket, and emit only the edges needed to connect them."""
    mask_cache: dict[int, np.ndarray] = {}
    pairs, pair_count = [], 0
    for (prefix_bits, bucket), parts in groupby(
        _bucket_parts(batches), key=itemgetter(0)
    ):
        if prefix_bits not in mask_cache:
            mask_cache[prefix_bits] = np.array(
                _bit_flip_masks(range(64 - prefix_bits), half), np.uint64
            )
        fingerprints = np.concatenate([part for _, part in parts])
        if len(fingerprints) < 2:
            continue
        candidates = _find_collisions(
            fingerprints, prefix_bits, bucket, mask_cache[prefix_bits], half
        )
        pairs.append(
            candidates[:, np.bitwise_count(candidates[0] ^ candidates[1]) <= radius]
        )
        pair_count += pairs[-1].shape[1]
        if pair_count > _PAIRS_PER_BATCH:
            yield _edges_to_roots(np.hstack(pairs))
            pairs, pair_count = [], 0
    if pair_count:
        yield _edges_to_roots(np.hstack(pairs))


def _bucket_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, np.ndarray]]:
    for batch in batches:
        prefix_bits = batch["bits"].to_numpy()
        buckets = batch["bucket"].to_numpy().view(np.uint64)
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for start, end in pairwise(
            np.union1d(run_bounds(prefix_bits), run_bounds(buckets))
        ):
            yield (int(prefix_bits[start]), int(buckets[start])), fingerprints[
                start:end
            ]


def _find_collisions(
    fingerprints: np.ndarray,
    prefix_bits: int,
    bucket: int,
    masks: np.ndarray,
    half: int,
) -> np.ndarray:
    """Enumerate a bucket's variants and pair each one's source fingerprints with its nearest source."""
    used_flips = np.bitwise_count(
        (fingerprints >> (64 - prefix_bits)) ^ np.uint64(bucket)
    )
    base_variants = np.uint64(bucket << (64 - prefix_bits)) | fingerprints & np.uint64(
        2 ** (64 - prefix_bits) - 1
    )
    sources, variants = [], []
    for flips in range(half + 1):
        allowed_masks = masks[np.bitwise_count(masks) <= half - flips]
        sources.append(np.repeat(fingerprints[used_flips == flips], len(allowed_masks)))
        variants.append(
            (base_variants[used_flips == flips, None] ^ allowed_masks).ravel()
        )
    sources = np.concatenate(sources)
    variants = np.concatenate(variants)

    sorted_variants = np.sort(variants)
    collision_idx, variant_ids = HashSet(
        np.unique(sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]])
    ).find(variants)
    sources = sources[collision_idx]
    order = np.argsort(
        variant_ids * (half + 1) + np.bitwise_count(sources ^ variants[collision_idx])
    )
    sources = sources[order]
    bounds = run_bounds(variant_ids[order])
    nearest = np.repeat(sources[bounds[:-1]], np.diff(bounds))
    return np.stack([sources, nearest])[:, sources != nearest]


def _edges_to_roots(pairs: np.ndarray) -> pa.RecordBatch:
    fingerprints, vertex_ids = np.unique(pairs.view(np.int64), return_inverse=True)
    roots = fingerprints[
        local_connected_components(len(fingerprints), *vertex_ids.reshape(2, -1))
    ]
    is_non_root = roots != fingerprints
    return pa.record_batch({"a": fingerprints[is_non_root], "b": roots[is_non_root]})
