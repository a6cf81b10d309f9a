"""Shared executor-side helpers for vectorized text processing on flat byte and hash arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target bytes of text that a task processes at a time. A longer text is never split.
_CHUNK_BYTES = 2**21

# Slices up to this many bytes are faster to copy as matrix rows than individually.
_NARROW_SLICE_BYTES = 128

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)
_SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes(_SPACE if bytes([n]).isspace() else n for n in range(256))
_PUNCTUATION_TO_SPACE = bytes(
    n if n > 127 or bytes([n]).isalnum() else _SPACE for n in range(256)
)


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of roughly equal ``text`` size to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for start, end in pairwise(
            run_bounds(sizes_to_offsets(sizes)[:-1] // _CHUNK_BYTES)
        ):
            yield batch.slice(start, end - start)


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to chunks of ``text`` as an Arrow UDF, treating nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        chunks = chunk_batches([pa.record_batch({"text": texts.fill_null("")})])
        return pa.concat_arrays([func(chunk["text"]) for chunk in chunks])

    return F.arrow_udf(apply, return_type)(F.col("text").cast("string"))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def expand_group_indices(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_ids,
        np.arange(len(group_ids)) - sizes_to_offsets(group_sizes)[group_ids],
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets into that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def copy_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy slices of ``data``, which may overlap, into an Arrow binary array."""
    lengths = ends - starts
    max_length = int(lengths.max(initial=1))
    if max_length > _NARROW_SLICE_BYTES:
        raw = data.tobytes()
        return pa.array(
            [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
        )
    rows = sliding_window_view(np.pad(data, (0, max_length)), max_length)[starts]
    interleaved_offsets = sizes_to_offsets(
        np.column_stack([lengths, max_length - lengths]).ravel()
    )
    return binary_array(rows.ravel(), interleaved_offsets).take(
        2 * np.arange(len(starts))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read the first eight bytes of each slice as a zero-padded little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of ``data``. Slices must be non-empty."""
    block_counts = (ends - starts + 7) >> 3
    slice_idx, block_idx = expand_group_indices(block_counts)
    pos = starts[slice_idx] + 8 * block_idx
    remaining = ends[slice_idx] - pos
    hashes = mix64(
        leading_bytes(data, pos, remaining)
        + remaining.astype(np.uint64) * _GOLDEN_RATIO_64
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    return np.diff(prefix_sums[sizes_to_offsets(block_counts)])


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``window_size`` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def sort_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix, sorted bytewise, and each input row's dense rank."""
    row_bytes = np.ascontiguousarray(rows).view(np.uint8)
    # Presort on the first eight bytes as integers to reduce the work of the slower string sort.
    prefixes = np.zeros((len(rows), 8), np.uint8)
    prefixes[:, : row_bytes.shape[1]] = row_bytes[:, :8]
    order = np.argsort(prefixes.view(">u8").ravel().astype(np.uint64))
    byte_strings = row_bytes.take(order, axis=0).view(f"V{row_bytes.shape[1]}").ravel()
    ranks = np.empty_like(order)
    _, first_idx, ranks[order] = np.unique(
        byte_strings, return_index=True, return_inverse=True
    )
    return rows.take(order[first_idx], axis=0), ranks


class TokenizedTexts(NamedTuple):
    """Tokens for a batch of texts, stored as slices of the space-delimited ``data`` buffer.

    The token indices of text ``n`` range from ``bounds[n]`` to ``bounds[n + 1]``, end exclusive.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def of_text(self, text_idx: int) -> list[bytes]:
        start, end = self.bounds[text_idx : text_idx + 2]
        if start == end:
            return []
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes().split()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, without normalization."""
    return _tokenize(texts, _WHITESPACE_TO_SPACE)


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercased runs of Unicode letters, marks and digits."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    return _tokenize(normalized, _PUNCTUATION_TO_SPACE)


def _tokenize(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))


class HashSet:
    """Sorted, distinct hashes with a bitmap prefilter that quickly rejects most non-members."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._mask = 2 ** min(max(len(hashes).bit_length() + 5, 16), 24) - 1
        self._filter = np.zeros(self._mask + 1, dtype=bool)
        self._filter[hashes.view(np.int64) & self._mask] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``values`` and in the set's sorted hashes."""
        candidate_idx = np.flatnonzero(self._filter[values.view(np.int64) & self._mask])
        hash_idx = np.searchsorted(self._hashes[:-1], values[candidate_idx])
        is_match = self._hashes[hash_idx] == values[candidate_idx]
        return candidate_idx[is_match], hash_idx[is_match]
