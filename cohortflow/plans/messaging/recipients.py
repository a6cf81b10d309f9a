"""Recipient opt-outs and delivery status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import is_chat_id
from cohortflow.operators.skew import salted_join
from cohortflow.sources.id_lists import IdList, read_ids
from cohortflow.storage import materialize


def opted_out_ids(users: DataFrame, opt_outs: IdList | None = None) -> DataFrame:
    """Return each distinct ``slack_id`` opted out by an account or listed in ``opt_outs``."""
    ids = users.filter("opted_out AND slack_id IS NOT NULL").select("slack_id")
    if opt_outs is not None:
        ids = ids.union(read_ids(users.sparkSession, opt_outs).select("id"))
    return materialize(ids.distinct(), "opt-outs")


def with_delivery_status(recipients: DataFrame, suppressed_ids: DataFrame) -> DataFrame:
    """Add ``delivery_status`` by ``slack_id``: ``suppressed``, ``send`` or ``no_id``.

    Opt-outs are keyed by chat id, so they apply to every account that shares the id.
    """
    status = (
        F.when(F.col("is_suppressed"), "suppressed")
        .when(is_chat_id("slack_id"), "send")
        .otherwise("no_id")
    )
    suppression_flags = suppressed_ids.withColumn("is_suppressed", F.lit(True))
    return salted_join(recipients, suppression_flags, ["slack_id"], "left").select(
        *recipients.columns, status.alias("delivery_status")
    )
