"""Score and duration metrics for quiz attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import seconds_between

# An attempt's score as a fraction of the maximum, or null if either value is invalid. Spark orders
# NaN above infinity, so the comparisons exclude it too.
SCORE_RATIO = """
    IF(
        max_score > 0 AND max_score < double('infinity') AND score BETWEEN 0 AND max_score,
        score / max_score,
        NULL
    )
"""

# The rank error of percentile_approx is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2000


def profile_per_user(attempts: DataFrame, pass_threshold: float) -> DataFrame:
    """Count each user's attempts, and compute passes and mean score from their best per quiz."""
    return (
        attempts.filter("user_id IS NOT NULL")
        .distinct()
        .groupBy("user_id", "quiz_id")
        .agg(F.count("*").alias("attempts"), F.expr(f"max({SCORE_RATIO}) AS best"))
        .groupBy("user_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.count("*").alias("quizzes_attempted"),
            F.count_if(F.col("best") >= pass_threshold).alias("quizzes_passed"),
            F.avg("best").alias("average_score"),
        )
        .selectExpr("*", "quizzes_passed / quizzes_attempted AS proportion_passed")
    )


def get_first_attempts(attempts: DataFrame) -> DataFrame:
    """Return the earliest graded submission per user and quiz, with a ``retried`` flag.

    A user has multiple distinct attempts exactly when their min and max differ, which avoids a
    separate shuffle to deduplicate rows.
    """
    attempt_struct = (
        "struct(submitted_at, share, attempt_idx, landed_at, score, max_score)"
    )
    return (
        attempts.selectExpr("*", f"{SCORE_RATIO} AS share")
        .dropna(subset=["user_id", "submitted_at", "share"])
        .groupBy("user_id", "quiz_id")
        .agg(
            F.expr(f"min({attempt_struct}) AS first"),
            F.expr(f"max({attempt_struct}) AS last"),
        )
        .selectExpr(
            "user_id",
            "quiz_id",
            "first.submitted_at",
            "first.share",
            "first < last AS retried",
        )
    )


def difficulty_per_lesson(attempts: DataFrame, lessons: DataFrame) -> DataFrame:
    """Return learner count, learners who retried and mean first-attempt score per lesson quiz."""
    quiz_stats = (
        get_first_attempts(attempts)
        .groupBy("quiz_id")
        .agg(
            F.count("*").alias("learners"),
            F.count_if("retried").alias("retried"),
            F.avg("share").alias("first_try_mean"),
        )
    )
    return lessons.join(quiz_stats, "quiz_id", "left").selectExpr(
        "id AS lesson_id",
        "coalesce(learners, 0) AS learners",
        "coalesce(retried, 0) AS retried",
        "first_try_mean",
    )


def time_per_quiz(attempts: DataFrame) -> DataFrame:
    """Estimate each quiz's median, 90th and 99th percentile duration from mergeable sketches."""
    seconds = seconds_between(F.col("landed_at"), F.col("submitted_at")).cast("double")
    return (
        attempts.filter("submitted_at >= landed_at")
        .groupBy("quiz_id")
        .agg(
            F.count("*").alias("attempts"),
            F.percentile_approx(seconds, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "seconds"
            ),
        )
        .selectExpr(
            "quiz_id",
            "attempts",
            "seconds[0] AS p50_seconds",
            "seconds[1] AS p90_seconds",
            "seconds[2] AS p99_seconds",
        )
    )
