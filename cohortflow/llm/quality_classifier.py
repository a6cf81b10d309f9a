"""Grade document quality with ordinal regression on hashed text features.

Implements the cumulative-link model of McCullagh (1980). A single weight vector scores each text,
and ordered thresholds map the scores to grades::

    P(grade >= k) = sigmoid(weights . features - thresholds[k - 1])
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.arrays import (
    expand_group_indices,
    mix64,
    sizes_to_offsets,
    apply_text_udf,
    run_bounds,
    split_words,
)
from cohortflow.llm.corpus import labelled_sample
from cohortflow.llm.logistic import sigmoid

_FEATURE_HASH_BITS = 18
_BATCH, _EPOCHS, _LEAST_STEPS = 64, 6, 400
_LEARNING_RATE, _PENALTY = 0.5, 1e-5

# Shape code per byte: 1 for uppercase, 2 for a digit, 3 for any other letter, else the byte itself.
_BYTE_SHAPES = np.array(
    [
        (
            1
            if byte.isupper()
            else 2 if byte.isdigit() else 3 if byte.isalpha() or n > 127 else n
        )
        for n, byte in ((n, bytes([n])) for n in range(256))
    ],
    dtype=np.uint64,
)


class OrdinalModel(NamedTuple):
    """A weight for each hashed feature, and an ascending threshold for each grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray


class _SparseFeatures(NamedTuple):
    """CSR feature matrix: the entries of text ``n`` span ``bounds[n]:bounds[n + 1]``."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.slots] * self.values, self.bounds[:-1])

    def take(self, indices: np.ndarray) -> _SparseFeatures:
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        row_idx, offsets = expand_group_indices(sizes)
        entries = self.bounds[indices][row_idx] + offsets
        return _SparseFeatures(
            self.slots[entries], self.values[entries], sizes_to_offsets(sizes)
        )


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    max_examples: int = 10_000,
    max_bytes: int = 2**26,
) -> OrdinalModel:
    """Fit a model to ``ratings``, which map a ``doc_id`` to a ``grade`` from 0 to ``grades - 1``.

    Training uses at most ``max_examples`` rated documents and ``max_bytes`` of text. Null and
    out-of-range ratings are ignored, and a document with several ratings uses the highest. With no
    valid ratings, the model predicts a uniform distribution over the grades for every text.
    """
    if grades < 2:
        raise ValueError(f"an ordinal model needs at least 2 grades, not {grades}")
    valid_ratings = ratings.filter(F.col("grade").between(0, grades - 1))

    def featurize(texts: pa.Array) -> pa.Array:
        slots, values, bounds = _extract_features(texts)
        entries = pa.StructArray.from_arrays([slots, values], ["slot", "value"])
        return pa.ListArray.from_arrays(bounds.astype(np.int32), entries)

    features_col = apply_text_udf(featurize, "array<struct<slot: int, value: float>>")
    examples = (
        labelled_sample(docs, valid_ratings, "grade", max_examples, max_bytes)
        .select("label", "draw", features_col.alias("row"))
        .toArrow()
    )
    rows = examples["row"].combine_chunks()
    slots, values = (field.to_numpy() for field in rows.flatten().flatten())
    features = _SparseFeatures(
        slots, values, sizes_to_offsets(rows.value_lengths().to_numpy())
    )
    order = np.argsort(examples["draw"].to_numpy())
    return _fit_adagrad(features, examples["label"].to_numpy(), order, grades)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, least_grade: int = 1
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, which is ``P(grade >= least_grade)``.

    Existing columns with those names are replaced. Only ``text`` is read, with null treated as
    empty, so identical texts get identical grades.
    """
    if not 1 <= least_grade <= len(model.thresholds):
        raise ValueError(f"the model has no grade {least_grade} to select from")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(texts: pa.Array) -> pa.Array:
        weights, thresholds = broadcast_model.value
        tail_probs = sigmoid(
            _extract_features(texts).scores(weights) - thresholds[:, None]
        )
        return pa.StructArray.from_arrays(
            [tail_probs.sum(axis=0), tail_probs[least_grade - 1]], output_cols
        )

    output_cols = ["expected_grade", "tail_probability"]
    predictions = apply_text_udf(
        predict, "expected_grade double, tail_probability double"
    )
    return docs.withColumns({name: predictions[name] for name in output_cols})


def _extract_features(texts: pa.Array) -> _SparseFeatures:
    """Extract three L2-normalized groups of hashed features: words, word shapes and text length.

    A word's shape combines the classes of its first and last byte, its length, and whether it
    repeats the previous word. Shapes generalize to words and languages not seen in training.
    """
    words = split_words(texts)
    hashes = words.hashes()
    text_idx = words.owners()
    word_counts = np.diff(words.bounds)
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    word_length_bins = np.minimum((words.ends - words.starts) // 4, 5).astype(np.uint64)
    first = _BYTE_SHAPES[words.data[words.starts]]
    last = _BYTE_SHAPES[words.data[words.ends - 1]]
    shapes = mix64(first << 32 | last << 24 | word_length_bins << 16 | is_repeat << 8)
    text_length_hashes = mix64(np.log2(word_counts + 1).astype(np.uint64) + 1)

    all_text_idx = np.arange(len(word_counts))
    groups = (
        (text_idx, hashes),
        (text_idx, shapes),
        (all_text_idx, text_length_hashes),
    )
    keys = [
        (row_idx * len(groups) + group) << _FEATURE_HASH_BITS
        | (feature >> (64 - _FEATURE_HASH_BITS)).view(np.int64)
        for group, (row_idx, feature) in enumerate(groups)
    ]
    keys = np.sort(np.concatenate(keys))
    key_bounds = run_bounds(keys)
    block_ids, slots = np.divmod(keys[key_bounds[:-1]], 2**_FEATURE_HASH_BITS)
    counts = np.diff(key_bounds)
    values = np.sqrt(counts / np.bincount(block_ids, counts)[block_ids])
    bounds = run_bounds(block_ids // len(groups))
    return _SparseFeatures(slots.astype(np.int32), values.astype(np.float32), bounds)


def _fit_adagrad(
    features: _SparseFeatures, labels: np.ndarray, order: np.ndarray, grades: int
) -> OrdinalModel:
    """Maximize the likelihood with mini-batch AdaGrad.

    Thresholds are parameterized as the first threshold and the log of each gap to keep them ordered.
    """
    label_cdf = np.cumsum(np.bincount(labels, minlength=grades) + 1)[:-1] / (
        len(labels) + grades
    )
    init_thresholds = np.log(label_cdf / (1 - label_cdf))
    threshold_params, weights = np.append(
        init_thresholds[0], np.log(np.diff(init_thresholds))
    ), np.zeros(2**_FEATURE_HASH_BITS)
    param_grad_sq = np.full(len(threshold_params), 1.0)
    weight_grad_sq = np.full(len(weights), 1e-6)

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))

    steps = max(_LEAST_STEPS, _EPOCHS * len(labels) // _BATCH) if len(labels) else 0
    rng = np.random.default_rng(0)
    for _ in range(steps):
        batch_idx = order[rng.integers(len(order), size=_BATCH)]
        batch = features.take(batch_idx)
        batch_labels = labels[batch_idx]
        edges = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        scores = batch.scores(weights)
        prob_ge = sigmoid(scores - edges[batch_labels])
        prob_gt = sigmoid(scores - edges[batch_labels + 1])
        likelihood = np.maximum(prob_ge - prob_gt, 1e-12)

        edge_grad = np.bincount(
            batch_labels, prob_ge * (1 - prob_ge) / likelihood, grades + 1
        )
        edge_grad -= np.bincount(
            batch_labels + 1, prob_gt * (1 - prob_gt) / likelihood, grades + 1
        )
        param_grad = (
            np.cumsum(edge_grad[-2:0:-1])[::-1]
            * np.append(1, np.exp(threshold_params[1:]))
            / _BATCH
        )
        param_grad_sq += param_grad**2
        threshold_params -= _LEARNING_RATE * param_grad / np.sqrt(param_grad_sq)

        score_grad = np.repeat(prob_ge + prob_gt - 1, np.diff(batch.bounds)) / _BATCH
        slots, inverse = np.unique(batch.slots, return_inverse=True)
        weight_grad = (
            np.bincount(inverse, score_grad * batch.values) + _PENALTY * weights[slots]
        )
        weight_grad_sq[slots] += weight_grad**2
        weights[slots] -= _LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq[slots])
    return OrdinalModel(weights, compute_thresholds())
