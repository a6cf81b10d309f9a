"""Find text windows that exactly duplicate an earlier window in a corpus.

A *scheme* assigns each window a content-based key, chosen so that adjacent windows usually share
it. Each run of windows with the same key is shuffled as one text *fragment* to that key's bucket,
which co-locates all copies of a window for the scheme to sort. Hashes are only used to partition
and prefilter: duplicates are always confirmed on the text itself.

Three measures keep each bucket small enough for one task:

- The number of buckets scales with the corpus size.
- Map-side deduplication shuffles the text of only the earliest of identical fragments, and marks
  the others as duplicates. Overlapping copies, as in periodic text, are merged into one.
- Hot keys, shared by very many distinct fragments, are detected up front by sampling. Their
  windows are shuffled individually, each keyed by a hash of its full text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.arrays import (
    HashSet,
    binary_array,
    copy_slices,
    expand_group_indices,
    flatten_bytes,
    hash_slices,
    mix64,
    sizes_to_offsets,
    chunk_batches,
    run_bounds,
)
from cohortflow.operators.skew import salted_join
from cohortflow.session import get_shuffle_partitions, temporary_options
from cohortflow.storage import materialize_and_free_shuffle

# Source location of a fragment. Length 0 marks a known duplicate. A fragment also represents the
# overlapping copies of itself that start up to ``reach`` units later.
_ORIGIN_DTYPE = np.dtype(
    {
        "names": ["doc_id", "start", "reach", "length", "windows", "anchor"],
        "formats": ["<i8", "<i4", "<i4", "<i4", "<i2", "<i2"],
    }
)

# Caps the hot key broadcast at 8 MB. Hot keys beyond the cap only make their buckets larger.
_MAX_HOT_KEYS = 1_000_000

# Fragments of a very long text are extracted in batches of at most this size.
_FRAGMENTS_PER_BATCH = 250_000

_PASS_OPTIONS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Which copies a task marks as duplicates depends on its row order. If a retried task sees a
    # different order, Spark detects the checksum mismatch and recomputes all buckets.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


@dataclass(frozen=True)
class ShuffleConfig:
    """Shuffle tuning options. None of them affect the result.

    Attributes:
        passes: Number of corpus scans. Each shuffles only its share of the buckets, so more
            passes need less local disk.
        bucket_bytes: Target number of text bytes that a task sorts at a time.
        sample: Fraction of documents sampled to detect hot keys.
    """

    passes: int = 1
    bucket_bytes: int = 2**23
    sample: float = 0.01


class WindowRuns(NamedTuple):
    """Runs of same-key windows in a batch of texts. Windows consist of *units*: words or bytes.

    Attributes:
        data: Concatenated bytes of all texts.
        offsets: Start offset of each unit in ``data``, followed by the end offset of the last.
        bounds: Index of each text's first unit, followed by the total number of units.
        first: Index of each run's first unit.
        windows: Number of windows in each run.
        anchor: Index of the first unit of the content that determines each run's key.
        key: Key shared by the windows of each run.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


class Fragments(NamedTuple):
    """Runs extracted from their documents. Each origin's ``anchor`` is relative to its start."""

    origins: np.ndarray
    texts: pa.Array

    def take(self, indices: np.ndarray) -> Fragments:
        return Fragments(self.origins.take(indices), self.texts.take(indices))


class WindowScheme(Protocol):
    """Strategy for keying and comparing windows of ``width`` units.

    Attributes:
        within_document: Whether duplicates within the same document also count.
        expansion: Approximate number of shuffle bytes per byte of input text.
    """

    width: int
    within_document: bool
    expansion: float

    def cut(self, texts: pa.Array) -> WindowRuns:
        """Split the texts into runs so that every window belongs to exactly one run."""

    def rank(self, fragments: Fragments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fragment index, offset and sort rank of each candidate duplicate window."""


def with_repeated_spans(
    docs: DataFrame, scheme: WindowScheme, routing: ShuffleConfig
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``spans``: the unit ranges of repeated windows, or null.

    Spans are unordered and may overlap. A document with a null id has no position in the corpus
    order, so it is excluded from matching. Rows that share an id are treated as one document and
    get the same spans.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    texts = docs.filter("doc_id IS NOT NULL")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_buckets = math.ceil(
        total_bytes * scheme.expansion / routing.bucket_bytes / routing.passes
    )
    buckets_per_pass = max(min_buckets, 2 * get_shuffle_partitions(spark))
    hot_keys = spark.sparkContext.broadcast(_find_hot_keys(texts, scheme, routing))

    pass_results = []
    for first_bucket in range(0, buckets_per_pass * routing.passes, buckets_per_pass):
        buckets = range(first_bucket, first_bucket + buckets_per_pass)
        partition_fn = partial(
            _partition_into_buckets,
            scheme,
            hot_keys,
            buckets_per_pass * routing.passes,
            buckets,
        )
        spans = (
            texts.mapInArrow(partition_fn, "bucket long, origins binary, texts binary")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_gather, scheme, routing), "doc_id long, start int, end int"
            )
        )
        with temporary_options(spark, _PASS_OPTIONS):
            pass_results.append(materialize_and_free_shuffle(spans, "repeats"))

    spans_by_doc = (
        reduce(DataFrame.union, pass_results)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    return salted_join(docs, spans_by_doc, ["doc_id"], "left")


def merge_spans(spans: pa.ListScalar, size: int) -> list[tuple[int, int]]:
    """Merge a document's overlapping or adjacent ``spans``, sorted and clipped to ``size`` units."""
    if not spans.is_valid:
        return []
    starts, ends = (
        np.minimum(field.to_numpy(), size) for field in spans.values.flatten()
    )
    coverage_delta = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    edges = np.flatnonzero(
        np.diff(np.cumsum(coverage_delta) > 0, prepend=False)
    ).tolist()
    return list(zip(edges[0::2], edges[1::2]))


def gaps(removed_spans: list[tuple[int, int]], size: int) -> Iterator[tuple[int, int]]:
    """Return the ranges not covered by the output of :func:`merge_spans`."""
    edges = [0, *(edge for span in removed_spans for edge in span), size]
    return zip(edges[0::2], edges[1::2])


def _find_hot_keys(
    texts: DataFrame, scheme: WindowScheme, routing: ShuffleConfig
) -> np.ndarray:
    """Estimate from a sample which keys have enough fragments to fill more than half a bucket."""

    def emit_fragment_sizes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            runs = scheme.cut(chunk["text"])
            fragments = _extract_fragments(scheme, runs, chunk["doc_id"].to_numpy())
            is_original = ~_duplicate_mask(
                scheme, fragments.origins, _dictionary_encode_texts(fragments)
            )
            keys = runs.key[is_original].view(np.int64)
            lengths = fragments.origins["length"][is_original]
            yield pa.record_batch({"key": keys, "length": lengths})

    hot_keys = (
        texts.sample(routing.sample, seed=0)
        .mapInArrow(emit_fragment_sizes, "key long, length int")
        .groupBy("key")
        .agg(F.sum("length").alias("size"))
        .filter(F.col("size") > routing.sample * routing.bucket_bytes / 2)
        .orderBy(F.desc("size"))
        .limit(_MAX_HOT_KEYS)
    )
    return np.sort(hot_keys.toArrow()["key"].to_numpy().view(np.uint64))


def _partition_into_buckets(
    scheme: WindowScheme,
    crowded: Broadcast,
    bucket_count: int,
    buckets: range,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split texts into fragments, and pack each batch into one row per bucket in ``buckets``."""
    hot_keys = HashSet(np.asarray(crowded.value, np.uint64))
    for chunk in chunk_batches(batches):
        runs = _split_hot_key_runs(scheme.cut(chunk["text"]), scheme.width, hot_keys)
        bucket_ids = (runs.key % bucket_count).view(np.int64)
        selected_idx = np.flatnonzero(
            (bucket_ids >= buckets.start) & (bucket_ids < buckets.stop)
        )
        for run_idx in np.array_split(
            selected_idx, len(selected_idx) // _FRAGMENTS_PER_BATCH + 1
        ):
            fragments = _extract_fragments(
                scheme, _take_runs(runs, run_idx), chunk["doc_id"].to_numpy()
            )
            shuffle_idx, is_duplicate = _map_side_combine(scheme, fragments)
            doc_buckets = mix64(fragments.origins["doc_id"].astype(np.uint64)) % len(
                buckets
            )
            target_buckets = np.where(
                is_duplicate,
                doc_buckets.view(np.int64) + buckets.start,
                bucket_ids[run_idx],
            )
            order = shuffle_idx[np.argsort(target_buckets[shuffle_idx], kind="stable")]
            compacted = fragments._replace(
                texts=pc.if_else(is_duplicate, b"", fragments.texts)
            )
            yield _pack_fragments(compacted.take(order), target_buckets[order])


def _gather(
    scheme: WindowScheme, routing: ShuffleConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find repeated spans per bucket, deduplicating the buffer whenever it grows too large."""
    for _, parts in groupby(_unpack_fragments(batches), key=itemgetter(0)):
        buffer = []
        buffer_bytes = 0
        max_bytes = 2 * routing.bucket_bytes
        for _, fragments in parts:
            is_duplicate = fragments.origins["length"] == 0
            yield _whole_fragment_spans(fragments.origins[is_duplicate], scheme.width)
            buffer.append(fragments.take(np.flatnonzero(~is_duplicate)))
            buffer_bytes += fragments.texts.nbytes
            if buffer_bytes > max_bytes:
                fragments = _concat_fragments(buffer)
                is_duplicate = _duplicate_mask(
                    scheme, fragments.origins, _dictionary_encode_texts(fragments)
                )
                yield _whole_fragment_spans(
                    fragments.origins[is_duplicate], scheme.width
                )
                buffer = [fragments.take(np.flatnonzero(~is_duplicate))]
                buffer_bytes = buffer[0].texts.nbytes
                max_bytes = max(max_bytes, 2 * buffer_bytes)
        fragments = _concat_fragments(buffer)
        if len(fragments.origins):
            yield _find_repeated_windows(scheme, fragments)


def _take_runs(runs: WindowRuns, indices: np.ndarray) -> WindowRuns:
    per_run_fields = ("first", "windows", "anchor", "key")
    return runs._replace(
        **{name: getattr(runs, name)[indices] for name in per_run_fields}
    )


def _split_hot_key_runs(runs: WindowRuns, width: int, crowded: HashSet) -> WindowRuns:
    """Split runs with a hot key into single-window runs, each keyed by a hash of its full text."""
    is_hot = np.zeros(len(runs.key), dtype=bool)
    is_hot[crowded.find(runs.key)[0]] = True
    if not is_hot.any():
        return runs
    run_idx, window_offsets = expand_group_indices(np.where(is_hot, runs.windows, 1))
    runs = _take_runs(runs, run_idx)
    is_hot = is_hot[run_idx]
    first = runs.first + window_offsets
    starts = runs.offsets[first[is_hot]]
    ends = runs.offsets[first[is_hot] + width]
    runs.key[is_hot] = hash_slices(runs.data, starts, ends)
    return runs._replace(first=first, windows=np.where(is_hot, 1, runs.windows))


def _extract_fragments(
    scheme: WindowScheme, runs: WindowRuns, doc_ids: np.ndarray
) -> Fragments:
    text_idx = np.searchsorted(runs.bounds, runs.first, side="right") - 1
    starts = runs.offsets[runs.first]
    ends = runs.offsets[runs.first + runs.windows - 1 + scheme.width]
    origins = np.zeros(len(text_idx), _ORIGIN_DTYPE)
    origins["doc_id"] = doc_ids[text_idx]
    origins["start"] = runs.first - runs.bounds[text_idx]
    origins["length"] = ends - starts
    origins["windows"] = runs.windows
    origins["anchor"] = runs.anchor - runs.first
    return Fragments(origins, copy_slices(runs.data, starts, ends))


def _pack_fragments(fragments: Fragments, bucket_ids: np.ndarray) -> pa.RecordBatch:
    bounds = run_bounds(bucket_ids)
    data, offsets = flatten_bytes(fragments.texts)
    return pa.record_batch(
        {
            "bucket": bucket_ids[bounds[:-1]],
            "origins": binary_array(
                fragments.origins.view(np.uint8), bounds * _ORIGIN_DTYPE.itemsize
            ),
            "texts": binary_array(data, offsets[bounds]),
        }
    )


def _unpack_fragments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Fragments]]:
    for batch in batches:
        bucket_ids = batch["bucket"].to_numpy()
        for start, end in pairwise(run_bounds(bucket_ids)):
            origins = flatten_bytes(batch["origins"][start:end])[0].view(_ORIGIN_DTYPE)
            data, _ = flatten_bytes(batch["texts"][start:end])
            yield bucket_ids[start], Fragments(
                origins, binary_array(data, sizes_to_offsets(origins["length"]))
            )


def _concat_fragments(parts: list[Fragments]) -> Fragments:
    origins, texts = zip(*parts)
    return Fragments(np.concatenate(origins), pa.concat_arrays(texts))


def _dictionary_encode_texts(fragments: Fragments) -> np.ndarray:
    return fragments.texts.dictionary_encode().indices.to_numpy()


def _duplicate_mask(
    scheme: WindowScheme, origins: np.ndarray, text_codes: np.ndarray
) -> np.ndarray:
    """Return a mask of the fragments whose text duplicates that of an earlier fragment."""
    return _later_occurrence_mask(
        scheme, text_codes, origins["doc_id"], origins["start"]
    )


def _map_side_combine(
    scheme: WindowScheme, fragments: Fragments
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fragment indices to shuffle and a duplicate mask. Updates the origins in place."""
    origins = fragments.origins
    text_codes = _dictionary_encode_texts(fragments)
    is_duplicate = _duplicate_mask(scheme, origins, text_codes)
    origins["length"][is_duplicate] = 0

    repeated_idx = np.flatnonzero(np.bincount(text_codes)[text_codes] > 1)
    order = repeated_idx[np.argsort(text_codes[repeated_idx], kind="stable")]
    group_bounds = run_bounds(2 * text_codes[order] + is_duplicate[order])
    starts = origins["start"][order]
    chain_bounds = np.union1d(
        group_bounds,
        _overlap_bounds(origins["doc_id"][order], starts, starts + scheme.width),
    )
    origins["reach"][order[chain_bounds[:-1]]] = (
        starts[chain_bounds[1:] - 1] - starts[chain_bounds[:-1]]
    )
    return (
        np.delete(np.arange(len(text_codes)), np.delete(order, chain_bounds[:-1])),
        is_duplicate,
    )


def _overlap_bounds(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the bounds of overlap chains, in which each span starts within the previous one."""
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    starts_outside = (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1])
    is_boundary[1:-1] = starts_outside | (doc_ids[1:] != doc_ids[:-1])
    return np.flatnonzero(is_boundary)


def _later_occurrence_mask(
    scheme: WindowScheme, group_ids: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the items that come after the first occurrence in their group."""
    sentinel = np.iinfo(np.int64).max
    is_later = np.zeros(len(group_ids), dtype=bool)
    for sort_key in (doc_ids, starts) if scheme.within_document else (doc_ids,):
        group_min = np.full(group_ids.max(initial=0) + 1, sentinel)
        np.minimum.at(
            group_min,
            group_ids,
            np.where(is_later, sentinel, sort_key.astype(np.int64)),
        )
        is_later |= sort_key > group_min[group_ids]
    return is_later


def _whole_fragment_spans(origins: np.ndarray, width: int) -> pa.RecordBatch:
    last_window = origins["start"] + origins["reach"] + origins["windows"] - 1
    return _build_span_batch(origins["doc_id"], origins["start"], last_window + width)


def _find_repeated_windows(
    scheme: WindowScheme, fragments: Fragments
) -> pa.RecordBatch:
    fragment_idx, window_offsets, ranks = scheme.rank(fragments)
    doc_ids = fragments.origins["doc_id"][fragment_idx]
    starts = fragments.origins["start"][fragment_idx] + window_offsets
    duplicate_idx = np.flatnonzero(
        _later_occurrence_mask(scheme, ranks, doc_ids, starts)
    )
    ends = (
        starts[duplicate_idx]
        + fragments.origins["reach"][fragment_idx[duplicate_idx]]
        + scheme.width
    )
    return _build_span_batch(doc_ids[duplicate_idx], starts[duplicate_idx], ends)


def _build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    first_idx = _overlap_bounds(doc_ids, starts, ends)[:-1]
    starts = np.int32(starts[first_idx])
    ends = np.int32(np.maximum.reduceat(ends, first_idx))
    return pa.record_batch({"doc_id": doc_ids[first_idx], "start": starts, "end": ends})
