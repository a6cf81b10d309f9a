"""Match free-text requester names in support requests to user accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import normalize_name
from cohortflow.operators.skew import salted_join
from cohortflow.plans.support.requests import extract_distinct_requests
from cohortflow.storage import materialize

# Extracts the text between the first "(" and the next ")", or null if there is no such pair.
_PROJECT_EXPR = r"get(regexp_extract_all(text, '^[^(]*+[(]([^)]*+)[)]'), 0) AS project"


def match_requests_to_accounts(
    messages: DataFrame,
    users: DataFrame,
    user_projects: DataFrame,
    projects: DataFrame,
    room_assignments: DataFrame,
    bot_id: str,
) -> DataFrame:
    """Add ``user_id`` and ``room`` to each request that matches exactly one account.

    A match is the only account with the requester's name (``namesakes`` is 1) or, failing that,
    the only such account ever enrolled in the request's project (``on_project`` is 1). Accounts
    are pre-aggregated by name, so duplicate names cannot cause join fan-out.
    """
    full_name = normalize_name(F.concat_ws(" ", "first_name", "last_name"))
    accounts = users.select("user_id", full_name.alias("name")).dropna()
    by_name = accounts.groupBy("name").agg(
        F.count("*").alias("namesakes"), F.min("user_id").alias("named")
    )
    by_project = (
        user_projects.join(
            projects.selectExpr("id AS project_id", "name AS project"), "project_id"
        )
        .select("user_id", "project")
        .distinct()
        .join(accounts, "user_id")
        .groupBy("name", "project")
        .agg(F.count("*").alias("on_project"), F.min("user_id").alias("enrolled"))
    )

    requests = extract_distinct_requests(messages, bot_id, F.expr(_PROJECT_EXPR))
    enriched = materialize(
        requests.withColumn("name", normalize_name("requester")), "requests"
    )
    enriched = salted_join(
        enriched, materialize(by_name, "namesakes"), ["name"], "left"
    )
    enriched = salted_join(
        enriched, materialize(by_project, "enrolled"), ["name", "project"], "left"
    )
    matched_id = F.expr(
        "CASE WHEN namesakes = 1 THEN named WHEN on_project = 1 THEN enrolled END"
    )
    enriched = enriched.withColumn("user_id", matched_id)
    rooms = materialize(room_assignments.select("user_id", "room"), "rooms")
    return salted_join(enriched, rooms, ["user_id"], "left").selectExpr(
        "channel_id",
        "ts",
        "requester",
        "answered",
        "coalesce(namesakes, 0) AS namesakes",
        "coalesce(on_project, 0) AS on_project",
        "user_id",
        "room",
    )
