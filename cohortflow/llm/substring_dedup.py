"""Deduplicate repeated word sequences using super-k-mer partitioning.

This adapts the approach of disk-based k-mer counters (Li et al., "Memory efficient minimum
substring partitioning", 2013), using words instead of bases. A window's minimiser is the minimum
hash of its word n-grams. Consecutive windows with the same minimiser are packed into one string, a
super-k-mer, and shuffled to the minimiser's bucket, where sorting gives exact window counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cohortflow.llm.arrays import (
    expand_group_indices,
    hash_windows,
    mix64,
    sizes_to_offsets,
    chunk_batches,
    run_bounds,
    sliding_min,
    sort_rows,
    split_words,
)
from cohortflow.llm.repeats import (
    Fragments,
    ShuffleConfig,
    WindowRuns,
    gaps,
    merge_spans,
    with_repeated_spans,
)

# In periodic text the minimiser never changes. Capping windows per run yields duplicate fragments.
_MAX_RUN_LENGTH = 60

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    minimiser: int = 5,
    routing: ShuffleConfig = ShuffleConfig(passes=2),
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller ID, or at a lower offset in the same document.
    Windows are matched against the original input by exact word comparison, ignoring whitespace.
    ``minimiser`` (a length in words) and ``routing`` affect only performance.

    Returns one row per input row: ``doc_id``, the remaining ``text`` joined by single spaces, the
    input's ``n_words``, and the merged ``removed`` word ranges (zero-based, end-exclusive).
    Other columns are ignored. Null text is treated as empty. Documents with a null ID are excluded
    from matching, and rows with the same ID are treated as one document.
    """
    if not 1 <= minimiser <= window:
        raise ValueError(
            f"a minimiser of {minimiser} words does not fit a window of {window}"
        )
    spans_df = with_repeated_spans(docs, SuperKmers(window, minimiser), routing)
    return spans_df.mapInArrow(_remove_spans, from_arrow_schema(_RESULT_SCHEMA))


@dataclass(frozen=True)
class SuperKmers:
    """Windows of ``width`` words, keyed by their minimum-hash n-gram of ``minimiser`` words."""

    width: int
    minimiser: int
    within_document = True

    @property
    def expansion(self) -> float:
        return 1 + 2 * (self.width - 1) / (self.width - self.minimiser + 2)

    def cut(self, texts: pa.Array) -> WindowRuns:
        words = split_words(texts)
        ngram_hashes = hash_windows(words.hashes(), self.minimiser)
        minimisers = sliding_min(ngram_hashes, self.width - self.minimiser + 1)

        bounds = np.union1d(run_bounds(minimisers), words.bounds)
        text_ends = words.bounds[
            np.searchsorted(words.bounds, bounds[:-1], side="right")
        ]
        window_counts = np.maximum(
            np.minimum(bounds[1:], text_ends - self.width + 1) - bounds[:-1], 0
        )
        run_idx, chunk_idx = expand_group_indices(-(-window_counts // _MAX_RUN_LENGTH))
        starts = bounds[run_idx] + chunk_idx * _MAX_RUN_LENGTH
        window_counts = np.minimum(
            window_counts[run_idx] - chunk_idx * _MAX_RUN_LENGTH, _MAX_RUN_LENGTH
        )

        # Pack the text so that every word is followed by exactly one space.
        keep_mask = words.data != ord(" ")
        keep_mask[words.ends] = True
        offsets = sizes_to_offsets(words.ends - words.starts + 1)
        keys = mix64(minimisers[starts])
        return WindowRuns(
            words.data[keep_mask],
            offsets,
            words.bounds,
            starts,
            window_counts,
            starts,
            keys,
        )

    def rank(self, fragments: Fragments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = pc.split_pattern(fragments.texts, b" ")
        word_ids = words.flatten().dictionary_encode().indices.to_numpy()
        fragment_idx, window_idx = expand_group_indices(fragments.origins["windows"])
        starts = words.offsets.to_numpy()[fragment_idx] + window_idx

        # A window with a unique hash cannot be a duplicate, so only the rest need an exact sort.
        hashes = hash_windows(word_ids.astype(np.uint64), self.width)[starts]
        _, hash_idx, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_candidate = counts[hash_idx] > 1
        _, rank = sort_rows(
            sliding_window_view(word_ids, self.width)[starts[is_candidate]]
        )
        return fragment_idx[is_candidate], window_idx[is_candidate], rank


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        deduped_texts, word_counts, removed_spans = [], [], []
        for text, spans in zip(
            chunk["text"].cast(pa.binary()).to_pylist(), chunk["spans"]
        ):
            words = text.split()
            word_counts.append(len(words))
            removed_spans.append(merge_spans(spans, len(words)))
            retained_parts = (
                b" ".join(words[a:b])
                for a, b in gaps(removed_spans[-1], len(words))
                if a < b
            )
            deduped_texts.append(b" ".join(retained_parts))
        yield pa.record_batch(
            [chunk["doc_id"], deduped_texts, word_counts, removed_spans],
            schema=_RESULT_SCHEMA,
        )
