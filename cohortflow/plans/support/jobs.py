"""Jobs that report on support activity in the chat history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators.pagerank import weighted_pagerank
from cohortflow.plans.rooms.seating import seat_students
from cohortflow.plans.support.replies import build_reply_edges, compute_response_times
from cohortflow.plans.support.requesters import match_requests_to_accounts
from cohortflow.plans.support.requests import (
    build_channel_digests,
    extract_distinct_requests,
    find_frequent_requesters,
    get_recent_requests,
)
from cohortflow.settings import DEFAULTS, Settings
from cohortflow.sources.course import Source, open_course
from cohortflow.sources.id_lists import IdList, read_channels


def support_requests(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every support request with its requester and whether it was answered."""
    messages = open_course(spark, source).table("chat_messages")
    return extract_distinct_requests(messages, settings.support_bot)


def requester_accounts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each support request by requester name to an account and its room on the run date."""
    course = open_course(spark, source)
    tables = course.tables("chat_messages", "users", "user_projects", "projects")
    return match_requests_to_accounts(
        *tables, seat_students(course, settings), settings.support_bot
    )


def support_digest(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    until: date | None = None,
    channels: IdList | None = None,
) -> DataFrame:
    """Build a per-channel digest of request counts and waiting requesters since yesterday.

    The period runs from 00:00 yesterday to the latest message, or to 00:00 on ``until``. If
    ``channels`` is given, exactly those get a digest; otherwise every channel in the history does.
    """
    course = open_course(spark, source)
    messages = course.table("chat_messages")
    target_channels = read_channels(course, channels)
    digests = build_channel_digests(
        get_recent_requests(messages, settings, until), target_channels
    )
    return (
        digests
        if channels is None
        else digests.join(target_channels, "channel_id", "left_semi")
    )


def support_response_times(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report support request counts and response times by channel and day."""
    return compute_response_times(
        open_course(spark, source).table("chat_messages"), settings.support_bot
    )


def approx_frequent_requesters(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    one_in: int = 1000,
) -> DataFrame:
    """Find the requesters who account for a large share of all support requests."""
    return find_frequent_requesters(support_requests(spark, source, settings), one_in)


def helper_rank(spark: SparkSession, source: Source, iterations: int = 20) -> DataFrame:
    """Rank chat helpers by weighted PageRank over the reply graph."""
    edges = build_reply_edges(open_course(spark, source).table("chat_messages"))
    return weighted_pagerank(edges, iterations).toDF(
        "author_id", "replies_given", "score"
    )
