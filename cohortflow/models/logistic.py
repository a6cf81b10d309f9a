"""Logistic regression that is fitted with MLlib and applied as a column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round results to hide floating-point noise from non-deterministic summation order.
DECIMALS = 6


def fit_logistic(
    examples: DataFrame, num_features: int, penalty: float, standardize: bool = True
) -> tuple[float, list[float]]:
    """Fit a boolean ``label`` on ``features`` vectors and return the intercept and weights.

    ``penalty`` is relative to the summed loss, so regularisation weakens as the training set grows.
    If either class has no examples, the model falls back to the smoothed base rate.
    """
    total, positives = examples.agg(F.count("*"), F.count_if("label")).first()
    if num_features == 0 or positives in (0, total):
        return math.log((positives + 1) / (total - positives + 1)), [0.0] * num_features
    estimator = LogisticRegression(
        regParam=penalty / total, standardization=standardize, tol=1e-4
    )
    model = estimator.fit(examples.selectExpr("features", "double(label) AS label"))
    return model.intercept, model.coefficients.toArray().tolist()


def fit_probability_column(
    train_df: DataFrame, label: str, features: Sequence[str], penalty: float = 5.0
) -> Column:
    """Fit ``label`` on numeric SQL expressions and return a predicted probability column."""
    feature_array = F.expr(
        "array({})".format(", ".join(f"double({feature})" for feature in features))
    )
    examples = train_df.select(F.expr(label), array_to_vector(feature_array)).toDF(
        "label", "features"
    )
    intercept, weights = fit_logistic(examples, len(features), penalty)
    terms = [
        f"{weight!r}D * double({feature})" for weight, feature in zip(weights, features)
    ]
    return log_odds_to_probability(F.expr(" + ".join(terms)) + intercept)


def log_odds_to_probability(log_odds: Column) -> Column:
    return F.round(1 / (1 + F.exp(-log_odds)), DECIMALS)
