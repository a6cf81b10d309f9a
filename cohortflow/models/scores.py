"""Model first-attempt quiz scores as a global mean plus user ability and quiz ease effects."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import midnight
from cohortflow.models.logistic import DECIMALS
from cohortflow.plans.learning.quizzes import get_first_attempts
from cohortflow.storage import materialize

# Shrink each effect towards zero by adding this many pseudo-attempts with zero residual.
_PRIOR_ATTEMPTS = 2


def forecast_scores(
    attempts: DataFrame, since: date, num_iterations: int = 2
) -> DataFrame:
    """Predict scores for first attempts submitted on or after ``since``, training on earlier ones.

    Quiz and user effects are fitted alternately, each on the other's residuals. Users and quizzes
    not seen in training have an effect of zero.
    """
    if num_iterations < 1:
        raise ValueError(f"passes must be at least 1, not {num_iterations}")
    first_attempts = materialize(
        get_first_attempts(attempts).drop("retried"), "first-tries"
    )
    is_train = F.col("submitted_at") < midnight(since)
    train_df = first_attempts.filter(is_train)
    mean = train_df.agg(F.expr("coalesce(avg(share), 0.5D)")).first()[0]

    def fit_effects(
        df: DataFrame, key: str, effect_col: str, other_col: str
    ) -> DataFrame:
        effect = F.sum(F.col("share") - mean - F.col(other_col)) / (
            F.count("*") + _PRIOR_ATTEMPTS
        )
        return materialize(df.groupBy(key).agg(effect.alias(effect_col)), effect_col)

    train_with_ability = train_df.withColumn("ability", F.lit(0.0))
    for _ in range(num_iterations):
        quiz_effects = fit_effects(
            train_with_ability, "quiz_id", "ease", other_col="ability"
        )
        user_effects = fit_effects(
            train_df.join(quiz_effects, "quiz_id"),
            "user_id",
            "ability",
            other_col="ease",
        )
        train_with_ability = train_df.join(user_effects, "user_id")

    prediction_expr = f"{mean!r}D + coalesce(ability, 0) + coalesce(ease, 0)"
    return (
        first_attempts.filter(~is_train)
        .join(quiz_effects, "quiz_id", "left")
        .join(user_effects, "user_id", "left")
        .selectExpr(
            "user_id",
            "quiz_id",
            "share AS actual",
            f"round(least(greatest({prediction_expr}, 0), 1), {DECIMALS}) AS predicted",
        )
    )
