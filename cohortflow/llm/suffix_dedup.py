"""Deduplicate byte sequences across documents using suffix sorting with prefix-free parsing.

Following Boucher et al., "Prefix-free parsing for building big BWTs" (2019), a rolling hash selects
trigger strings, and a phrase runs from just after the start of one trigger to the end of the next.
Phrase suffixes that contain the full closing trigger form a prefix-free set. Corpus suffixes can
therefore be sorted first by phrase suffix, using the suffix array of the *dictionary* of distinct
phrases, and then by the following suffix of the *parse*. For repetitive text the dictionary is
small, and each phrase is sorted once regardless of its frequency.

Two design choices allow the algorithm to be distributed:

- A trigger is a string whose minimum rolling hash is at either end (a closed syncmer; Edgar, 2021).
  Unlike a modulo test, this guarantees a trigger in every window, which bounds phrase length.
- Equal phrase suffixes end in the same trigger, so both suffix arrays can be partitioned by trigger
  into independent buckets. The parse is sorted only to the depth of one window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cohortflow.llm.arrays import (
    expand_group_indices,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    chunk_batches,
    sliding_min,
    sort_rows,
)
from cohortflow.llm.repeats import (
    Fragments,
    ShuffleConfig,
    WindowRuns,
    gaps,
    merge_spans,
    with_repeated_spans,
)

# The rolling hash reads this many bytes as an integer and multiplies it by 2^32 / golden ratio.
_ROLLING_HASH_BYTES = 4
_ROLLING_MULTIPLIER = np.uint32(2654435761)

# Scan for triggers in blocks that fit in the CPU cache.
_BLOCK_SIZE = 2**16

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "kept": pa.binary(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, routing: ShuffleConfig = ShuffleConfig(passes=3)
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller ID.

    Matching uses the UTF-8 bytes of the original input. A match never spans a document boundary,
    and duplicates within one document are retained. ``routing`` affects only performance.

    Returns one row per input row: ``doc_id``, the ``kept`` bytes (which may split a multi-byte
    character), the input's ``n_bytes``, and the merged ``removed`` ranges (zero-based,
    end-exclusive). Other columns are ignored. Null text is treated as empty. Documents with a null
    ID are excluded from matching, and rows with the same ID are treated as one document.
    """
    if not _ROLLING_HASH_BYTES + 1 <= length <= 1000:
        raise ValueError(
            f"matches must be {_ROLLING_HASH_BYTES + 1} to 1000 bytes long, not {length}"
        )
    spans_df = with_repeated_spans(docs, PrefixFreeParse(length), routing)
    return spans_df.mapInArrow(_remove_spans, from_arrow_schema(_RESULT_SCHEMA))


@dataclass(frozen=True)
class PrefixFreeParse:
    """Windows of ``width`` bytes, keyed by the closing trigger of the phrase they start in."""

    width: int
    within_document = False

    @property
    def trigger_length(self) -> int:
        """The maximum trigger length that guarantees a complete trigger in every window."""
        return (self.width + _ROLLING_HASH_BYTES) // 2

    @property
    def expansion(self) -> float:
        return 1 + 2 * (self.width - 1) / (
            self.trigger_length - _ROLLING_HASH_BYTES + 2
        )

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return trigger start offsets. Each trigger is determined only by its own bytes."""
        last_offset = self.trigger_length - _ROLLING_HASH_BYTES
        matches = [np.zeros(0, np.int64)]
        for start in range(0, len(data) - self.trigger_length + 1, _BLOCK_SIZE):
            block = data[start : start + _BLOCK_SIZE + self.trigger_length - 1]
            ngrams = np.ndarray(
                len(block) - _ROLLING_HASH_BYTES + 1, "<u4", block, strides=(1,)
            )
            hashes = ngrams * _ROLLING_MULTIPLIER
            min_hashes = sliding_min(hashes, last_offset + 1)
            is_trigger = (hashes[: len(min_hashes)] == min_hashes) | (
                hashes[last_offset:] == min_hashes
            )
            matches.append(np.flatnonzero(is_trigger) + start)
        return np.concatenate(matches)

    def cut(self, texts: pa.Array) -> WindowRuns:
        data, bounds = flatten_bytes(texts)
        triggers = self.triggers(data)
        trigger_counts = np.diff(np.searchsorted(triggers, bounds))
        first = np.maximum(
            np.append(0, triggers + 1)[:-1], np.repeat(bounds[:-1], trigger_counts)
        )
        last = np.minimum(triggers, np.repeat(bounds[1:] - self.width, trigger_counts))
        has_windows = first <= last
        first = first[has_windows]
        last = last[has_windows]
        triggers = triggers[has_windows]
        keys = self._keys(data, triggers)
        return WindowRuns(
            data,
            np.arange(len(data) + 1),
            bounds,
            first,
            last - first + 1,
            triggers,
            keys,
        )

    def rank(self, fragments: Fragments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(fragments.texts)
        triggers = offsets[:-1] + fragments.origins["anchor"]
        shared_idx = _find_shared_phrases(
            self._keys(data, triggers), fragments.origins["doc_id"]
        )
        starts = offsets[shared_idx]
        ends = offsets[shared_idx + 1]
        phrase_ends = triggers[shared_idx] + self.trigger_length

        first_suffix, suffix_rank = self._sort_dictionary(data, starts, phrase_ends)
        parse_rank, rank_at_depth = self._sort_parse(data, phrase_ends, ends)

        fragment_idx, window_idx = expand_group_indices(
            fragments.origins["windows"][shared_idx]
        )
        parse_depth = self.width - (phrase_ends - starts)[fragment_idx] + window_idx
        dictionary_key = suffix_rank[first_suffix[fragment_idx] + window_idx]
        parse_key = rank_at_depth[parse_rank[fragment_idx], parse_depth]
        _, corpus_rank = np.unique(
            dictionary_key << 32 | parse_key, return_inverse=True
        )
        return shared_idx[fragment_idx], window_idx, corpus_rank

    def _keys(self, data: np.ndarray, triggers: np.ndarray) -> np.ndarray:
        """Hash each trigger by reading its bytes as overlapping integers."""
        size = 8 if self.trigger_length >= 8 else _ROLLING_HASH_BYTES
        int_view = np.ndarray(
            max(len(data) - size + 1, 0), f"<u{size}", data, strides=(1,)
        )
        keys = np.zeros(len(triggers), np.uint64)
        for offset in range(0, self.trigger_length, size):
            keys = mix64(
                keys ^ int_view[min(offset, self.trigger_length - size) :][triggers]
            )
        return keys

    def _sort_dictionary(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the distinct phrases' suffixes that contain the full closing trigger.

        Returns the index of each input phrase's longest suffix (its shorter suffixes follow
        consecutively) and the rank of every suffix.
        """
        dictionary, phrase_idx = sort_rows(_pad_slices(data, starts, ends, self.width))
        suffix_counts = np.zeros(len(dictionary), np.int64)
        suffix_counts[phrase_idx] = ends - starts - self.trigger_length + 1
        suffixes = sliding_window_view(
            np.pad(dictionary, [(0, 0), (0, self.width)]), self.width, 1
        )
        _, rank = sort_rows(suffixes[expand_group_indices(suffix_counts)])
        return sizes_to_offsets(suffix_counts)[phrase_idx], rank

    def _sort_parse(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the byte sequences that follow the phrases.

        Returns each sequence's rank and a lookup table from (rank, depth) to the rank of its first
        ``depth`` bytes. The table is derived from the common prefixes of adjacent sorted rows.
        """
        depth = self.width - self.trigger_length
        sorted_rows, rank = sort_rows(_pad_slices(data, starts, ends, depth))
        prefix_differs = np.zeros((len(sorted_rows), depth + 1), dtype=bool)
        prefix_differs[1:, 1:] = np.logical_or.accumulate(
            sorted_rows[1:] != sorted_rows[:-1], axis=1
        )
        return rank, np.cumsum(prefix_differs, axis=0, dtype=np.int32)


def _find_shared_phrases(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of phrases whose trigger occurs in more than one document."""
    unique_keys, key_idx = np.unique(keys, return_inverse=True)
    reference_doc_ids = np.empty(len(unique_keys), np.int64)
    reference_doc_ids[key_idx] = doc_ids
    is_shared = np.zeros(len(unique_keys), dtype=bool)
    is_shared[key_idx[doc_ids != reference_doc_ids[key_idx]]] = True
    return np.flatnonzero(is_shared[key_idx])


def _pad_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return slices of ``data`` as the rows of a zero-padded matrix."""
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return rows * (np.arange(width) < (ends - starts)[:, None])


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        deduped_texts, byte_counts, removed_spans = [], [], []
        for text, spans in zip(
            chunk["text"].cast(pa.binary()).to_pylist(), chunk["spans"]
        ):
            byte_counts.append(len(text))
            removed_spans.append(merge_spans(spans, len(text)))
            deduped_texts.append(
                b"".join(text[a:b] for a, b in gaps(removed_spans[-1], len(text)))
            )
        yield pa.record_batch(
            [chunk["doc_id"], deduped_texts, byte_counts, removed_spans],
            schema=_RESULT_SCHEMA,
        )
