"""Conditional upserts of quiz scores and task verifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.sinks.tables import StoredTable

_SCORE_KEY = ("user_id", "quiz_id")
_COMPLETION_KEY = ("user_id", "task_id")


def get_best_scores(attempts: DataFrame) -> DataFrame:
    """Return the highest finite score per user and quiz, breaking ties by earliest submission."""
    return (
        attempts.dropna(subset=["user_id", "submitted_at"])
        .filter("abs(score) < double('infinity')")
        .groupBy(*_SCORE_KEY)
        .agg(F.expr("min(struct(-score, submitted_at, score)) AS best"))
        .selectExpr(*_SCORE_KEY, "best.score", "best.submitted_at")
    )


def merge_best_scores(table: StoredTable, attempts: DataFrame) -> None:
    """Upsert the output of :func:`get_best_scores`, updating rows where the new score is higher.

    A late-arriving attempt with the same score and an earlier timestamp also updates the row.
    """
    update_condition = (
        "incoming.score > stored.score"
        " OR incoming.score = stored.score AND incoming.submitted_at < stored.submitted_at"
    )
    table.upsert(get_best_scores(attempts), _SCORE_KEY, update_condition)


def aggregate_task_completions(completion_events: DataFrame) -> DataFrame:
    """Return the first completion time per user and task, and whether any event was verified."""
    return completion_events.groupBy(*_COMPLETION_KEY).agg(
        F.min("timestamp_completed").alias("completed_at"),
        F.bool_or("verified").alias("verified"),
    )


def merge_verifications(table: StoredTable, completion_events: DataFrame) -> None:
    """Upsert ``verified`` flags from completion events, updating only unverified rows."""
    flags = aggregate_task_completions(completion_events).drop("completed_at")
    table.upsert(flags, _COMPLETION_KEY, "NOT stored.verified")
