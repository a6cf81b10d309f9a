"""Jobs that fit and apply models. Forecasts include the actual outcome for evaluation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cohortflow.models.attendance import forecast_attendance
from cohortflow.models.requests import forecast_unanswered
from cohortflow.models.scores import forecast_scores
from cohortflow.models.segments import assign_segments, work_done
from cohortflow.models.withdrawal import forecast_withdrawals
from cohortflow.settings import DEFAULTS, Settings
from cohortflow.sources.course import Source, open_course

_ACTIVITY_TABLES = ("students", "quiz_scores", "project_tasks_complete")


def attendance_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    evening: date | None = None,
) -> DataFrame:
    """Predict attendance on ``evening`` (default: yesterday) from earlier checklists."""
    checklists = open_course(spark, source).table("filled_checklists")
    return forecast_attendance(checklists, evening or settings.yesterday)


def withdrawal_risk(
    spark: SparkSession,
    source: Source,
    starts_from: date = date(2023, 7, 1),
    starts_until: date = date(2023, 11, 1),
) -> DataFrame:
    """Predict withdrawal risk for students in the selected intakes from their first four weeks."""
    tables = open_course(spark, source).tables(*_ACTIVITY_TABLES)
    return forecast_withdrawals(*tables, starts_from, starts_until)


def quiz_score_forecast(
    spark: SparkSession, source: Source, since: date = date(2023, 12, 15)
) -> DataFrame:
    """Predict the scores of first quiz attempts submitted on or after ``since``."""
    return forecast_scores(open_course(spark, source).table("quiz_scores"), since)


def unanswered_request_risk(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    since: date | None = None,
) -> DataFrame:
    """Predict which support requests go unanswered, by default starting from last week's Monday."""
    messages = open_course(spark, source).table("chat_messages")
    since = since or settings.week[0] - timedelta(weeks=1)
    return forecast_unanswered(messages, settings.support_bot, since)


def learner_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    segments: int = 5,
) -> DataFrame:
    """Cluster students into segments by their activity overall and in the last four weeks."""
    tables = open_course(spark, source).tables(*_ACTIVITY_TABLES)
    return assign_segments(
        work_done(*tables, settings.as_of - timedelta(weeks=4)), segments
    )
