"""Entity resolution for accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import email_key, is_chat_id
from cohortflow.operators.components import connected_components
from cohortflow.operators.skew import salted_join
from cohortflow.storage import materialize


def link_accounts(users: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared email or chat ID.

    Each account gets its component's minimum user ID and size. Edges link an account only to the
    minimum user ID with the same contact. This yields the same components as linking every pair,
    but needs just one edge per account and contact, however many accounts share it.
    """
    contact_keys = F.array(
        F.concat(F.lit("email "), email_key("email")),
        F.when(is_chat_id("slack_id"), F.concat(F.lit("chat "), "slack_id")),
    )
    contacts = users.select("user_id", F.explode(contact_keys).alias("contact")).filter(
        "contact IS NOT NULL"
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("user_id").alias("lowest"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = salted_join(
        contacts, materialize(shared_contacts, "shared-contacts"), ["contact"]
    )
    components = connected_components(edges.selectExpr("user_id AS a", "lowest AS b"))
    return users.join(
        components.withColumnRenamed("vertex", "user_id"), "user_id", "left"
    ).selectExpr(
        "user_id",
        "coalesce(component, user_id) AS person_id",
        "coalesce(component_size, 1) AS accounts",
    )
