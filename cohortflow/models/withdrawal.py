"""Predict student withdrawals from their first four weeks of activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import midnight
from cohortflow.models.logistic import fit_probability_column
from cohortflow.plans.learning.quizzes import SCORE_RATIO
from cohortflow.storage import materialize

_OBSERVED_DAYS = 28

_AGGREGATIONS = {
    "attempts": "sum(attempts)",
    "ticks": "sum(ticks)",
    "second_half": f"sum(IF(day >= {_OBSERVED_DAYS // 2}, attempts + ticks, 0))",
    "last_day": "greatest(max(day), 0)",
    "graded": "sum(graded)",
    "marks": "sum(marks)",
}
_FEATURES = (
    "log1p(attempts)",
    "log1p(ticks)",
    "log1p(second_half)",
    "last_day",
    "graded = 0",
    "marks / greatest(graded, 1)",
)


def forecast_withdrawals(
    students: DataFrame,
    attempts: DataFrame,
    task_completions: DataFrame,
    starts_from: date,
    starts_until: date,
) -> DataFrame:
    """Predict withdrawal ``risk`` for students starting in a period, training on prior intakes."""
    eligible_students = students.filter(
        F.col("start_date_iso") < midnight(starts_until)
    )
    events = attempts.selectExpr(
        "user_id", "submitted_at AS time", "true AS is_quiz", f"{SCORE_RATIO} AS share"
    ).union(
        task_completions.selectExpr("user_id", "timestamp_completed", "false", "NULL")
    )
    # Pre-aggregate by day so that highly active users do not skew the join.
    early_activity = (
        events.filter(
            F.col("time") < midnight(starts_until + timedelta(days=_OBSERVED_DAYS))
        )
        .groupBy("user_id", F.to_date("time").alias("date"))
        .agg(
            F.count_if("is_quiz").alias("attempts"),
            F.expr("count_if(NOT is_quiz) AS ticks"),
            F.count("share").alias("graded"),
            F.sum("share").alias("marks"),
        )
        .join(eligible_students.select("user_id", "start_date_iso"), "user_id")
        .withColumn("day", F.expr("datediff(date, to_date(start_date_iso))"))
        .filter(F.col("day") < _OBSERVED_DAYS)
        .groupBy("user_id")
        .agg(
            *(
                F.expr(f"{agg_expr} AS {name}")
                for name, agg_expr in _AGGREGATIONS.items()
            )
        )
    )
    examples = materialize(
        eligible_students.selectExpr(
            "user_id", "start_date_iso", "status <=> 'withdrawn' AS withdrawn"
        )
        .join(early_activity, "user_id", "left")
        .fillna(0, list(_AGGREGATIONS)),
        "withdrawal-features",
    )
    is_train = F.col("start_date_iso") < midnight(starts_from)
    risk = fit_probability_column(examples.filter(is_train), "withdrawn", _FEATURES)
    return examples.filter(~is_train).select("user_id", "withdrawn", risk.alias("risk"))
