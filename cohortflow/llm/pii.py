"""Detect and redact PII with weak supervision, using only native Spark expressions.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each one.
Expectation-maximisation estimates each labeler's reliability per PII kind from their agreement
(Dawid and Skene, 1979). The resulting soft labels train a logistic span classifier, whose features
include the span's shape and preceding context as well as the votes.

All features are discrete, so Spark aggregates the corpus into one count per feature combination,
which yields a few thousand rows at most. Both models are fitted to those counts, and the classifier
is inlined into the query plan as an expression. No text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.corpus import sql_let, sql_literal, prefix_scan_sql
from cohortflow.llm.logistic import fit_logistic, sigmoid
from cohortflow.llm.pii_labelers import PII_KINDS, LABELERS, PiiKind

# PII kinds identified by format alone. Their spans are reported regardless of the classifier score.
CERTAIN_KINDS = tuple(kind.name for kind in PII_KINDS if kind.certain)

_CONTEXT_CHARACTERS = 48

# Prior labeler accuracy, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20

# Probability assigned to a candidate when every labeler abstains.
_UNSUPPORTED_PROBABILITY = 0.02


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies, keyed by PII kind and labeler, and the classifier weights."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, float]


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit a span model to all candidates in the ``text`` column of ``docs``. No labels are needed."""
    rows = sorted(
        docs.selectExpr(f"inline({_candidates_sql()})")
        .groupBy("kind", "votes", "features")
        .count()
        .collect()
    )
    kind_ids = np.array([row["kind"] for row in rows], dtype=int)
    votes = np.array([row["votes"] for row in rows], dtype=int).reshape(
        -1, len(LABELERS)
    )
    counts = np.array([row["count"] for row in rows], dtype=float)
    is_certain = np.array(
        [PII_KINDS[kind_id].certain for kind_id in kind_ids], dtype=bool
    )
    known_labels = np.where(is_certain, votes[:, 0] > 0, np.nan)

    reliabilities, probs = {}, np.zeros(len(rows))
    for kind_id, kind in enumerate(PII_KINDS):
        mask = kind_ids == kind_id
        reliability, probs[mask] = estimate_reliabilities(
            votes[mask], counts[mask], known_labels[mask]
        )
        reliabilities[kind.name] = dict(zip(LABELERS, reliability.tolist()))

    feature_names = sorted({name for row in rows for name in row["features"]})
    indicators = [[name in row["features"] for name in feature_names] for row in rows]
    features = np.array(indicators, dtype=float).reshape(len(rows), len(feature_names))
    weights = fit_logistic(features, probs, counts, penalty=0.01)
    return SpanModel(reliabilities, dict(zip(feature_names, weights.tolist())))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, known_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's PII probability using EM.

    For each pattern, ``votes`` holds a row of 1, -1 and 0, ``counts`` its frequency, and
    ``known_labels`` its true label or NaN. Labelers are assumed independent and better than chance.
    """
    reliability = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(500):
        probs = sigmoid(votes @ np.log(reliability / (1 - reliability)))
        probs = np.where(votes.any(axis=1), probs, _UNSUPPORTED_PROBABILITY)
        probs = np.where(np.isnan(known_labels), probs, known_labels)

        correct_votes = (counts * probs) @ (votes > 0) + (counts * (1 - probs)) @ (
            votes < 0
        )
        total_votes = counts @ (votes != 0)
        estimate = (correct_votes + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            total_votes + _PRIOR_VOTES
        )
        reliability, prev_reliability = np.clip(estimate, 0.55, 0.999), reliability
        if np.abs(reliability - prev_reliability).max() < 1e-7:
            break
    return reliability, probs


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add or overwrite a ``spans`` column with the PII detected in each row of ``docs``.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points (zero-based, end
    exclusive), and a ``probability``. Spans are ordered by start and then by kind, and spans of
    different kinds may overlap. Null or empty text has no spans, and duplicate rows get identical
    spans. If ``model`` is not provided, one is fitted to ``docs``.
    """
    return docs.withColumn("spans", F.expr(_spans_sql(model or fit_span_model(docs))))


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. All other text and nulls are preserved.
    """
    return docs.withColumn(
        "text", _redact_spans(_spans_sql(model or fit_span_model(docs)))
    )


def _candidates_sql() -> str:
    """Build SQL for all candidates in ``text``, with ``start``, ``kind``, ``end``, votes and features."""
    kind_exprs = (
        _kind_candidates_sql(kind_id, kind) for kind_id, kind in enumerate(PII_KINDS)
    )
    return sql_let(f"concat({', '.join(kind_exprs)})", has_digit="text RLIKE '[0-9]'")


def _kind_candidates_sql(kind_id: int, kind: PiiKind) -> str:
    """Build SQL for one kind's candidates, deriving offsets from the match and gap lengths."""
    pattern = sql_literal(kind.pattern)
    assignment = sql_literal(r"""[=:]\s*+["']?\z""")
    sentence_start = sql_literal(r"(?:\A|[.!?\n])\s*+\z")
    span_features = [
        "''",
        "concat('length ', least(int(log2(length(value))), 6))",
        f"CASE WHEN before RLIKE {assignment} THEN 'assigned'"
        f" WHEN before RLIKE {sentence_start} THEN 'opening' ELSE 'inside' END",
    ]
    vote_features = [
        f"concat('{labeler} ', votes[{n}])" for n, labeler in enumerate(LABELERS)
    ]
    features = [
        *vote_features,
        *(
            f"concat('{kind.name}: ', {feature})"
            for feature in span_features + vote_features
        ),
    ]
    candidate = sql_let(
        f"""named_struct('start', ends[n] - length(value), 'kind', {kind_id}, 'end', ends[n],
            'votes', votes, 'features', array({", ".join(features)}))""",
        before=f"right(gaps[n], {_CONTEXT_CHARACTERS})",
        votes=kind.votes(),
    )
    candidates = sql_let(
        f"transform(found, (value, n) -> {candidate})",
        gaps=f"split(text, {pattern}, -1)",
        ends=prefix_scan_sql(
            "transform(found, (value, n) -> length(gaps[n]) + length(value))", "{} + {}"
        ),
    )
    extraction_sql = sql_let(
        f"IF(size(found) > 0, {candidates}, array())",
        found=f"regexp_extract_all(text, {pattern}, 0)",
    )
    return f"IF(text IS NOT NULL AND {kind.hint}, {extraction_sql}, array())"


def _spans_sql(model: SpanModel) -> str:
    entries = [
        f"{sql_literal(name)}, {weight!r}D" for name, weight in model.weights.items()
    ]
    weight = (
        f"try_element_at(map({', '.join(entries)}), feature)" if entries else "NULL"
    )
    logit = f"aggregate(span.features, 0D, (so_far, feature) -> so_far + coalesce({weight}, 0D))"
    kind_names = ", ".join(sql_literal(kind.name) for kind in PII_KINDS)
    certain_ids = ", ".join(
        str(kind_id) for kind_id, kind in enumerate(PII_KINDS) if kind.certain
    )
    probability = f"IF(span.kind IN ({certain_ids}), double(span.votes[0] > 0), 1 / (1 + exp(-{logit})))"
    scored_spans = f"""transform(sort_array({_candidates_sql()}), span -> named_struct(
        'kind', array({kind_names})[span.kind], 'start', span.start, 'end', span.end,
        'probability', {probability}))"""
    return f"filter({scored_spans}, span -> span.probability > 0.5)"


def _redact_spans(spans_sql: str) -> Column:
    """Build the redacted text column.

    Slicing a character array keeps this linear; each substring call would rescan from the start.
    """
    segments = """transform(spans, (span, n) -> IF(span.start < reach[n], '', concat(
        array_join(slice(characters, reach[n] + 1, span.start - reach[n]), ''),
        '[', upper(span.kind), ']')))"""
    redacted_text = sql_let(
        f"concat(array_join({segments}, ''), substr(text, reach[size(spans)] + 1))",
        characters="split(text, '')",
        reach=prefix_scan_sql("concat(array(0), spans.end)", "greatest({}, {})"),
    )
    return F.expr(
        sql_let(f"IF(size(spans) > 0, {redacted_text}, text)", spans=spans_sql)
    )
