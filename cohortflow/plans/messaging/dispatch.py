"""Convert an evening's messages to outbox entries, numbered in send order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortflow.operators.ordering import add_row_numbers
from cohortflow.plans.messaging.channels import agendas_per_channel
from cohortflow.plans.support.requests import build_channel_digests, get_recent_requests
from cohortflow.settings import Settings
from cohortflow.sources.course import Course
from cohortflow.sources.id_lists import IdList, read_channels
from cohortflow.storage import materialize

AGENDA_KIND = "agenda"
DIGEST_KIND = "digest"

UNREACHABLE_HEADINGS = {
    "user_id": "User",
    "display_name": "Name",
    "room": "Room",
    "message": "Message",
}


def build_channel_entries(
    course: Course, channel_ids: IdList | None, settings: Settings
) -> dict[str, DataFrame]:
    """Build each channel's daily agenda and support digest entries, keyed by message kind.

    Entries are numbered in the order of the channel list.
    """
    channels = add_row_numbers(
        read_channels(course, channel_ids), ["list_no", "channel_id"], "send_no"
    )
    messages, agenda_rows = course.tables("chat_messages", "agenda_rows")

    def build_entries(channel_texts: DataFrame, text_column: str) -> DataFrame:
        entries = channel_texts.join(channels, "channel_id").selectExpr(
            "channel_id AS recipient_key",
            "channel_id AS channel",
            "bigint(NULL) AS room",
            "'send' AS delivery_status",
            "send_no",
            f"{text_column} AS text",
        )
        return materialize(entries, f"{text_column}-entries")

    agendas = agendas_per_channel(channels, agenda_rows, "daily", settings)
    digests = build_channel_digests(get_recent_requests(messages, settings), channels)
    return {
        AGENDA_KIND: build_entries(agendas, "agenda"),
        DIGEST_KIND: build_entries(digests, "digest"),
    }


def assign_send_order(recipients: DataFrame) -> DataFrame:
    """Add ``send_no``, ordered by room and seat. It is null for students who are not messaged."""
    numbered = add_row_numbers(
        recipients.filter("delivery_status = 'send'"), ["room", "seat"], "send_no"
    )
    skipped = recipients.filter("delivery_status <> 'send'")
    return numbered.unionByName(skipped, allowMissingColumns=True)


def build_student_entries(messages: DataFrame) -> DataFrame:
    """Build one outbox entry per numbered message, even for students who share a chat id."""
    return messages.selectExpr(
        "string(user_id) AS recipient_key",
        "slack_id AS channel",
        "room",
        "delivery_status",
        "send_no",
        "message AS text",
    )
