"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is a poor signal for a short item in a long document.
Following Zhu et al., "LSH Ensemble" (2016), items are partitioned by size, and each partition
converts the containment threshold into its own Jaccard threshold. For each partition, documents
are scanned in overlapping windows of twice the partition's size, so recall does not depend on
document length. Every candidate is then verified by computing its exact shingle containment
against the full document.

Benchmark items often share a template. Template shingles are excluded from the signatures so that
a document containing only the template does not become a candidate for every item. Additional
bands compensate for the excluded shingles, which still count during verification.

An item shorter than a shingle is treated as a single shingle of all its words. It bypasses MinHash
and is looked up directly at every word position in a document.

The index is broadcast, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.arrays import (
    HashSet,
    TokenizedTexts,
    expand_group_indices,
    hash_windows,
    mix64,
    sizes_to_offsets,
    split_normalized_words,
    chunk_batches,
    run_bounds,
    split_words,
)
from cohortflow.llm.corpus import filter_by_key, row_key
from cohortflow.storage import materialize

_MIN_PARTITION_SIZE = 4

# Approximate index size per item in bytes, excluding its text.
_SIGNATURE_BYTES = 1000

# A signature covers at least this fraction of the shingles required for a match. This bounds the
# number of bands, which grows as the fraction decreases.
_MIN_SIGNED_FRACTION = 0.25


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and resource limits for the benchmark leak search.

    Attributes:
        shingle: Words per shingle. Case and punctuation are ignored.
        containment: Minimum fraction of an item's distinct shingles that a document must contain.
        miss_rate: False negative rate for a passage right at the containment threshold.
        block_bytes: Maximum broadcast index size. Larger benchmarks are searched block by block.
        template_items: Shingles shared by more than this many items are treated as template text.
    """

    shingle: int = 5
    containment: float = 0.8
    miss_rate: float = 1e-5
    block_bytes: int = 2**26
    template_items: int = 32

    def __post_init__(self):
        if (
            self.shingle < 1
            or not 0 < self.containment <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is not a possible search")

    def bands(self, num_shingles: int, num_indexed: int, window: int) -> int:
        """Return the number of single-hash bands needed to find an item in a window.

        The item's signature covers ``num_indexed`` of its ``num_shingles`` shingles.
        """
        min_overlap = num_indexed - (1 - self.containment) * num_shingles
        jaccard = min_overlap / (window + num_indexed - min_overlap)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-jaccard))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return distinct ``doc_id``, ``item_id`` and ``containment`` rows for items found in ``docs``.

    ``benchmark`` must have ``item_id`` and ``text``; extra columns in either table are ignored.
    Items shorter than a shingle match where all their words appear consecutively. Texts that are
    null or have no words never match. Null ids are reported like any other id.
    """
    return (
        _match_benchmark_items(docs, benchmark, search)
        .select("key.doc_id", "item_id", "containment")
        .distinct()
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Other rows, including duplicates, are kept."""
    return filter_by_key(
        docs, _match_benchmark_items(docs, benchmark, search), keep=False
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    texts = docs.select(row_key().alias("key"), F.col("text").cast("string")).dropna(
        subset="text"
    )
    items = benchmark.select("item_id", "text").dropna(subset="text").distinct()
    index_bytes = (
        items.agg(F.sum(F.octet_length("text") + _SIGNATURE_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(index_bytes / search.block_bytes)
    dtypes = dict(texts.dtypes + items.dtypes)
    schema = f"key {dtypes['key']}, item_id {dtypes['item_id']}, containment double"

    block_matches = []
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        item_ids, item_texts = (
            column.combine_chunks() for column in block_items.toArrow().columns
        )
        index = docs.sparkSession.sparkContext.broadcast(
            (item_ids, *_build_index(item_texts, search))
        )
        block_matches.append(
            materialize(
                texts.mapInArrow(partial(_scan_for_leaks, search, index), schema),
                "leaks",
            )
        )
        index.destroy()
    return reduce(DataFrame.union, block_matches)


def _build_index(
    texts: pa.Array, search: LeakSearchConfig
) -> tuple[list[bytes], list[tuple], list[tuple]]:
    """Return normalized texts and the arguments for each ``_MinHashPartition`` and ``_ShortItemIndex``."""
    normalized_texts, shingle_sets = [], []
    for chunk in chunk_batches([pa.record_batch({"text": texts})]):
        words = split_normalized_words(chunk["text"])
        hashes, counts = _shingle_hashes(words, search.shingle)
        normalized_texts += [
            b" ".join(words.of_text(item)) for item in range(len(counts))
        ]
        shingle_sets += [
            np.unique(hashes[start : start + n])
            for start, n in zip(words.bounds, counts)
        ]

    items_by_size = defaultdict(list)
    for item, shingles in enumerate(shingle_sets):
        if len(shingles):
            items_by_size[
                max(2 ** (len(shingles) - 1).bit_length(), _MIN_PARTITION_SIZE)
            ].append(item)

    indexed_sets = _drop_template_shingles(shingle_sets, search)
    partitions = []
    for size, items in items_by_size.items():
        counts = np.array([len(indexed_sets[item]) for item in items])
        hashes, starts = (
            np.concatenate([indexed_sets[item] for item in items]),
            sizes_to_offsets(counts)[:-1],
        )
        num_bands = max(
            search.bands(len(shingle_sets[item]), len(indexed_sets[item]), 2 * size)
            for item in items
        )
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(hashes * factor, starts)
                for factor in _permutations(num_bands)
            ]
        )
        order = np.argsort(minhashes)
        partitions.append(
            (
                size,
                num_bands,
                minhashes[order],
                np.tile(np.int32(items), num_bands)[order],
            )
        )
    return normalized_texts, partitions, _index_short_items(normalized_texts, search)


def _index_short_items(
    normalized_texts: list[bytes], search: LeakSearchConfig
) -> list[tuple]:
    """Group items shorter than a shingle by word count, as (width, sorted hashes, items) tuples."""
    items_by_width = defaultdict(list)
    for item, text in enumerate(normalized_texts):
        if 0 < (width := len(text.split())) < search.shingle:
            items_by_width[width].append(item)

    groups = []
    for width, items in items_by_width.items():
        words = split_words(pa.array([normalized_texts[item] for item in items]))
        hashes = hash_windows(words.hashes(), width)[words.bounds[:-1]]
        order = np.argsort(hashes)
        groups.append((width, hashes[order], np.int32(items)[order]))
    return groups


def _drop_template_shingles(
    shingle_sets: list[np.ndarray], search: LeakSearchConfig
) -> list[np.ndarray]:
    """Drop each item's template shingles, most frequent first, subject to ``_MIN_SIGNED_FRACTION``."""
    if not shingle_sets:
        return []
    _, inverse, item_counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    frequencies = np.split(
        item_counts[inverse],
        sizes_to_offsets([len(shingles) for shingles in shingle_sets])[1:-1],
    )
    indexed_sets = []
    for shingles, counts in zip(shingle_sets, frequencies):
        max_dropped = int(
            (1 - _MIN_SIGNED_FRACTION) * search.containment * len(shingles)
        )
        num_dropped = min(np.count_nonzero(counts > search.template_items), max_dropped)
        indexed_sets.append(shingles[np.argsort(-counts, kind="stable")[num_dropped:]])
    return indexed_sets


def _scan_for_leaks(
    search: LeakSearchConfig, index: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, item_texts, partition_args, short_index_args = index.value
    partitions = [_MinHashPartition(*args) for args in partition_args]
    short_indexes = [_ShortItemIndex(*args) for args in short_index_args]
    for chunk in chunk_batches(batches):
        words = split_normalized_words(chunk["text"])
        hashes, counts = _shingle_hashes(words, search.shingle)
        candidates = defaultdict(list)
        for partition in partitions:
            for row, items in partition.collisions(
                hashes, words.bounds, counts, search
            ):
                candidates[row].append(items)
        if short_indexes:
            word_hashes = words.hashes()
            text_indices = words.owners()
            for short_index in short_indexes:
                for row, items in short_index.collisions(word_hashes, text_indices):
                    candidates[row].append(items)

        matched_rows, matched_items, scores = [], [], []
        for row, items in candidates.items():
            get_doc_shingles = cache(partial(_shingles, words.of_text(row)))
            for item in np.unique(np.concatenate(items)):
                item_words = item_texts[item].split()
                width = min(len(item_words), search.shingle)
                item_shingles = _shingles(item_words, width)
                if (
                    score := len(item_shingles & get_doc_shingles(width))
                    / len(item_shingles)
                ) >= search.containment:
                    matched_rows.append(row)
                    matched_items.append(item)
                    scores.append(score)
        if matched_rows:
            keys = chunk["key"].take(matched_rows)
            ids = item_ids.take(matched_items)
            yield pa.record_batch({"key": keys, "item_id": ids, "containment": scores})


class _MinHashPartition:
    """MinHash LSH index for items with more than ``size / 2`` and at most ``size`` shingles."""

    def __init__(
        self, size: int, num_bands: int, minhashes: np.ndarray, items: np.ndarray
    ):
        self._size = size
        self._factors = _permutations(num_bands)
        self._items = items
        self._bounds = run_bounds(minhashes)
        self._minima = HashSet(minhashes[self._bounds[:-1]])

    def collisions(
        self,
        hashes: np.ndarray,
        firsts: np.ndarray,
        counts: np.ndarray,
        search: LeakSearchConfig,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, candidate items) pairs for band collisions with a text's windows.

        Each text is split into tiles of ``size`` shingles, and a window spans two adjacent tiles.
        """
        min_shingles = (
            1
            if self._size == _MIN_PARTITION_SIZE
            else search.containment * self._size / 2
        )
        tile_counts = np.where(counts >= min_shingles, -(-counts // self._size), 0)
        row, tile = expand_group_indices(tile_counts)
        positions = np.minimum(
            tile * self._size + np.arange(self._size)[:, None], counts[row] - 1
        )
        shingles = hashes[firsts[row] + positions]
        next_tile = np.arange(len(row)) + (tile + 1 < tile_counts[row])

        hits, permuted = [], np.empty_like(shingles)
        for factor in self._factors:
            minhashes = np.multiply(shingles, factor, out=permuted).min(axis=0)
            window, bucket = self._minima.find(
                np.minimum(minhashes, minhashes[next_tile])
            )
            hits.append(row[window] << 32 | bucket)
        for hit in np.unique(np.concatenate(hits)).tolist():
            text_index, bucket = divmod(hit, 2**32)
            yield text_index, self._items[
                self._bounds[bucket] : self._bounds[bucket + 1]
            ]


class _ShortItemIndex:
    """Hash index for items that are shorter than a shingle and have exactly ``width`` words."""

    def __init__(self, width: int, hashes: np.ndarray, items: np.ndarray):
        self._width = width
        self._items = items
        self._bounds = run_bounds(hashes)
        self._hashes = HashSet(hashes[self._bounds[:-1]])

    def collisions(
        self, word_hashes: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, candidate items) pairs for hash matches on ``width``-word windows."""
        starts, buckets = self._hashes.find(hash_windows(word_hashes, self._width))
        in_same_text = text_indices[starts] == text_indices[starts + self._width - 1]
        for hit in np.unique(
            (text_indices[starts] << 32 | buckets)[in_same_text]
        ).tolist():
            text_index, bucket = divmod(hit, 2**32)
            yield text_index, self._items[
                self._bounds[bucket] : self._bounds[bucket + 1]
            ]


def _permutations(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each defining a permutation of the 64-bit hash space."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def _shingle_hashes(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hash at each word position and the number of valid shingles per text."""
    return hash_windows(words.hashes(), width), np.maximum(
        np.diff(words.bounds) - width + 1, 0
    )


def _shingles(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[offset:] for offset in range(width))))
