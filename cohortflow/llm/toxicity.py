"""Detect toxic passages using maximum-scoring segment search.

Each word's score is its log-odds of occurring in toxic text, smoothed by a Dirichlet prior, minus a
small penalty. The linear-time algorithm of Ruzzo and Tompa (1999) finds all maximal segments with a
positive sum. In clean text of ``n`` words, the best sum follows an extreme-value distribution
(Karlin and Altschul, 1990)::

    P(best sum >= s) = 1 - exp(-rate * n * exp(-decay * s))

This makes passages comparable across document lengths. A document's evidence is the surprisal
(negative log p-value) of its significant passages, calibrated to a probability by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.arrays import (
    HashSet,
    TokenizedTexts,
    leading_bytes,
    mix64,
    apply_text_udf,
    split_normalized_words,
    chunk_batches,
    run_bounds,
)
from cohortflow.llm.corpus import labelled_sample
from cohortflow.llm.logistic import fit_logistic, sigmoid
from cohortflow.storage import materialize

# Word prefixes of these byte lengths act as stems, so scores generalise to other inflections.
_STEM_BYTES = (4, 5, 6, 7)

# Number of calibration folds. Each fold is scored with a lexicon trained on the other folds.
_FOLDS = 4
_CLASSES = ("clean", "toxic")
_COUNT_COLUMNS = [
    f"{class_name}_{fold}" for fold in range(_FOLDS) for class_name in _CLASSES
]


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters for the toxicity model.

    Attributes:
        most_examples: Maximum number of labelled documents, sampled by a hash of their ID.
        most_bytes: Maximum total text size of the sample, which also bounds the model size.
        prior: Dirichlet pseudo-count per token, split between the classes in proportion to size.
        least_evidence: Minimum log-likelihood ratio for a token to be considered significant.
        word_cost: Per-word penalty on a passage's score, which limits passage length.
        significance: Maximum p-value of a reported passage.
    """

    most_examples: int = 50_000
    most_bytes: int = 2**28
    prior: float = 2.0
    least_evidence: float = 6.0
    word_cost: float = 0.05
    significance: float = 0.05


class ToxicityModel(NamedTuple):
    """Sorted token hashes, their log-odds, and the extreme-value and calibration parameters."""

    tokens: np.ndarray
    log_odds: np.ndarray
    word_cost: float
    log_rate: float
    decay: float
    significance: float
    intercept: float
    slope: float


class _Segments(NamedTuple):
    """Maximal-scoring segments, sorted by their ``text`` index."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    score: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on ``labels``, which maps ``doc_id`` to ``toxic`` (1 for toxic, 0 for clean).

    Other label values are ignored, and conflicting labels resolve to toxic. If either class has no
    examples, the lexicon is empty and every text gets the same score, below 0.5.
    """
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1))
    examples = labelled_sample(
        docs, valid_labels, "toxic", config.most_examples, config.most_bytes
    )
    examples = examples.withColumn("fold", F.expr(f"int(pmod(draw, {_FOLDS}))"))
    lexicon, *fold_lexicons = _learn_lexicons(_count_tokens(examples), config)
    out_of_fold = _score_out_of_fold(examples, fold_lexicons, config.word_cost)
    targets = out_of_fold["label"].to_numpy()
    word_counts = out_of_fold["words"].to_numpy()
    score_lists = out_of_fold["scores"].combine_chunks()
    text_idx = score_lists.value_parent_indices().to_numpy()
    scores = score_lists.flatten().to_numpy()

    log_rate, decay = _fit_extreme_value_params(
        scores[targets[text_idx] == 0], word_counts[targets == 0].sum()
    )
    surprisal = _neg_log_p_value(scores, word_counts[text_idx], log_rate, decay)
    curve = _fit_calibration_curve(
        _aggregate_evidence(text_idx, surprisal, len(targets), config.significance),
        targets,
    )
    return ToxicityModel(
        *lexicon, config.word_cost, log_rate, decay, config.significance, *curve
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the significant ``passages`` for each ``text``.

    Each passage has ``start`` and ``end`` offsets into the text's alphanumeric tokens (zero-based,
    end-exclusive), its lowercased ``words``, and its ``p_value``. Existing output columns are
    overwritten. Only ``text`` is read. Null or empty text gets no passages and the minimum score.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        local_model = ToxicityModel(*broadcast_model.value)
        words = split_normalized_words(texts)
        segments = _find_segments(
            words, local_model.tokens, local_model.log_odds, local_model.word_cost
        )
        word_counts = np.diff(words.bounds)[segments.text]
        surprisal = _neg_log_p_value(
            segments.score, word_counts, local_model.log_rate, local_model.decay
        )
        evidence = _aggregate_evidence(
            segments.text, surprisal, len(texts), local_model.significance
        )

        significant = np.exp(-surprisal) <= local_model.significance
        text_idx = segments.text[significant]
        start = segments.start[significant]
        end = segments.end[significant]
        first_word = words.bounds[text_idx]
        byte_ranges = zip(
            words.starts[first_word + start], words.ends[first_word + end - 1]
        )
        passage_texts = [
            b" ".join(words.data[a:b].tobytes().split()) for a, b in byte_ranges
        ]
        fields = [
            start,
            end,
            pa.array(passage_texts, "string"),
            np.exp(-surprisal[significant]),
        ]
        passages = pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32),
            pa.StructArray.from_arrays(fields, ["start", "end", "words", "p_value"]),
        )
        scores = sigmoid(local_model.intercept + local_model.slope * evidence)
        return pa.StructArray.from_arrays([scores, passages], output_columns)

    output_columns = ["score", "passages"]
    passage_schema = "struct<start: long, end: long, words: string, p_value: double>"
    result = apply_text_udf(
        score_batch, f"score double, passages array<{passage_schema}>"
    )
    return docs.withColumns({name: result[name] for name in output_columns})


def maximal_segments(
    positions: Sequence[int], scores: Sequence[float], cost: float
) -> list[tuple[int, int, float]]:
    """Return the start, end and sum of every maximal-scoring segment, in linear time.

    The input is a sparse sequence: positive ``scores`` at sorted ``positions``, else ``-cost``.
    """
    # Each stack entry stores the cumulative sums at both ends of a segment and a back-pointer to
    # the nearest earlier segment with a lower starting sum, so the search can skip those between.
    stack: list[tuple[int, int, float, float, int]] = []
    total, cursor = 0.0, 0
    for position, score in zip(positions, scores):
        start, start_sum = position, total - cost * (position - cursor)
        total, cursor = start_sum + score, position + 1
        prev_idx = len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= start_sum:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= total:
                break
            start, _, start_sum, _, back_pointer = stack[prev_idx]
            del stack[prev_idx:]
            prev_idx = back_pointer
        stack.append((start, cursor, start_sum, total, prev_idx))
    return [
        (start, end, end_sum - start_sum) for start, end, start_sum, end_sum, _ in stack
    ]


def _token_views(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and token hashes, first for whole words and then for each stem length."""
    lengths = words.ends - words.starts
    yield np.arange(len(lengths)), words.hashes()
    prefixes = leading_bytes(words.data, words.starts, lengths)
    for size in _STEM_BYTES:
        word_idx = np.flatnonzero(lengths >= size)
        yield word_idx, mix64(prefixes[word_idx] << (64 - 8 * size))


def _count_tokens(examples: DataFrame) -> DataFrame:
    """Compute the document frequency of each ``token``, with one column per fold and class.

    Tokens count once per document, so a single repetitive document cannot dominate the lexicon.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = split_normalized_words(chunk["text"])
            word_idx, hashes = (
                np.concatenate(arrays) for arrays in zip(*_token_views(words))
            )
            encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
            token_ids = encoded.indices.to_numpy().astype(np.int64)
            pairs = np.sort(token_ids << 32 | words.owners()[word_idx])
            token_idx, text_idx = np.divmod(pairs[run_bounds(pairs)[:-1]], 2**32)
            column_idx = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
            counts = np.zeros((len(_COUNT_COLUMNS), len(encoded.dictionary)), np.int64)
            np.add.at(counts, (column_idx[text_idx], token_idx), 1)
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["token", *_COUNT_COLUMNS]
            )

    partial_counts = examples.mapInArrow(
        count_partition,
        ", ".join(f"{name} long" for name in ["token", *_COUNT_COLUMNS]),
    )
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return materialize(partial_counts.groupBy("token").agg(*sums), "token-counts")


def _learn_lexicons(counts: DataFrame, config: ToxicityTrainingConfig) -> list[tuple]:
    """Return the sorted tokens significantly associated with toxic documents, with their log-odds.

    The first lexicon is trained on all folds. Each subsequent lexicon holds out one fold.
    """
    totals = counts.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)).first()

    def build_log_odds(held_out_fold: int | None) -> Column:
        folds = [fold for fold in range(_FOLDS) if fold != held_out_fold]
        class_sizes = [
            sum(totals[f"{class_name}_{fold}"] or 0 for fold in folds)
            for class_name in _CLASSES
        ]
        if not all(class_sizes):
            return F.lit(None).cast("double")
        count_exprs = [
            f"({' + '.join(f'{class_name}_{fold}' for fold in folds)})"
            for class_name in _CLASSES
        ]
        log_rates, llr_terms = [], []
        for count, size in zip(count_exprs, class_sizes):
            class_ratio = size / sum(class_sizes)
            expected = f"{class_ratio}D * greatest({' + '.join(count_exprs)}, 1)"
            log_rates.append(
                F.expr(f"ln(({count} + {config.prior * class_ratio}D) / {size})")
            )
            llr_terms.append(
                F.expr(f"{count} * ln(greatest({count}, 1) / ({expected}))")
            )
        log_odds = log_rates[1] - log_rates[0]
        # Require the token in at least two toxic documents, however small the toxic class is.
        significant = (sum(llr_terms) >= config.least_evidence) & (
            F.expr(count_exprs[1]) > 1
        )
        return F.when(significant & (log_odds > config.word_cost), log_odds)

    columns = {
        f"without_{fold}": build_log_odds(fold) for fold in (None, *range(_FOLDS))
    }
    token_scores = counts.withColumns(columns).select("token", *columns)
    lexicon_table = token_scores.dropna("all", subset=list(columns)).toArrow()
    tokens = lexicon_table["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    sorted_scores = (lexicon_table[name].to_numpy()[order] for name in columns)
    return [
        (tokens[order][~np.isnan(scores)], scores[~np.isnan(scores)])
        for scores in sorted_scores
    ]


def _find_segments(
    words: TokenizedTexts, tokens: np.ndarray, log_odds: np.ndarray, cost: float
) -> _Segments:
    """Find the maximal segments in each text, scoring each word by its most toxic token."""
    lexicon = HashSet(tokens)
    word_scores = np.zeros(len(words.starts))
    for positions, hashes in _token_views(words):
        matched, lexicon_idx = lexicon.find(hashes)
        np.maximum.at(word_scores, positions[matched], log_odds[lexicon_idx] - cost)

    hits = np.flatnonzero(word_scores)
    hit_text_idx = np.searchsorted(words.bounds, hits, side="right") - 1
    positions, hit_scores = (hits - words.bounds[hit_text_idx]).tolist(), word_scores[
        hits
    ].tolist()
    segments = [
        (hit_text_idx[first], *segment)
        for first, end in pairwise(run_bounds(hit_text_idx))
        for segment in maximal_segments(
            positions[first:end], hit_scores[first:end], cost
        )
    ]
    *int_columns, score = np.reshape(segments, (-1, 4)).T
    text_idx, start, end = (column.astype(np.int64) for column in int_columns)
    return _Segments(text_idx, start, end, score.copy())


def _score_out_of_fold(
    examples: DataFrame, lexicons: list[tuple], cost: float
) -> pa.Table:
    """Return each example's ``label``, ``words`` count and out-of-fold segment ``scores``."""
    broadcast_lexicons = examples.sparkSession.sparkContext.broadcast(lexicons)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            for fold, lexicon in enumerate(broadcast_lexicons.value):
                fold_batch = chunk.filter(chunk["fold"].to_numpy() == fold)
                words = split_normalized_words(fold_batch["text"])
                segments = _find_segments(words, *lexicon, cost)
                bounds = np.searchsorted(
                    segments.text, np.arange(len(fold_batch) + 1)
                ).astype(np.int32)
                scores = pa.ListArray.from_arrays(bounds, segments.score)
                columns = [
                    fold_batch["draw"],
                    fold_batch["label"],
                    np.diff(words.bounds),
                    scores,
                ]
                yield pa.record_batch(columns, ["draw", "label", "words", "scores"])

    scores_df = examples.mapInArrow(
        score_partition, "draw long, label int, words long, scores array<double>"
    )
    return scores_df.toArrow().sort_by("draw")


def _fit_extreme_value_params(
    scores: np.ndarray, num_words: int
) -> tuple[float, float]:
    """Estimate the log rate and decay from the top half of the clean segment scores.

    Above a threshold, segments occur at a constant rate per word and their excess is exponential.
    A pseudo-observation with an excess of 1 keeps both finite if clean texts have no segments.
    """
    threshold = np.median(scores) if len(scores) else 0.0
    excess = np.append(scores[scores >= threshold] - threshold, 1.0)
    decay = 1 / excess.mean()
    return float(np.log(len(excess) / (num_words + 1)) + decay * threshold), float(
        decay
    )


def _neg_log_p_value(
    scores: np.ndarray, word_counts: np.ndarray, log_rate: float, decay: float
) -> np.ndarray:
    """Return each segment's negative log p-value given its text's word count. Always finite."""
    log_expected = log_rate + np.log(word_counts) - decay * scores
    clipped = np.clip(log_expected, -30, 30)
    return -np.log(-np.expm1(-np.exp(clipped))) + np.maximum(clipped - log_expected, 0)


def _aggregate_evidence(
    text_idx: np.ndarray, surprisal: np.ndarray, num_texts: int, significance: float
) -> np.ndarray:
    """Return log1p of each text's total significant surprisal, falling back to its maximum."""
    max_surprisal = np.zeros(num_texts)
    np.maximum.at(max_surprisal, text_idx, surprisal)
    significant_sum = np.bincount(
        text_idx, surprisal * (np.exp(-surprisal) <= significance), num_texts
    )
    return np.log1p(np.maximum(max_surprisal, significant_sum))


def _fit_calibration_curve(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve, clamped so that it increases and zero evidence scores below 0.5."""
    features = np.column_stack([np.ones(len(labels)), evidence])
    intercept, slope = fit_logistic(features, labels, np.ones(len(labels)), penalty=0.1)
    return float(min(intercept, -1.0)), float(max(slope, 0.5))
