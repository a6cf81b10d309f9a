"""Build and queue each student's personalized session message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import fill_template, pick_phrase
from cohortflow.plans.messaging.notices import NOTICES_BY_WEEKDAY, code_room
from cohortflow.plans.messaging.recipients import with_delivery_status
from cohortflow.plans.rooms.members import NAME_COLUMNS, with_roommates
from cohortflow.settings import Settings
from cohortflow.sinks.outbox import Outbox
from cohortflow.storage import materialize

STUDENT_KIND = "student"
MESSAGE_INPUTS = (*NAME_COLUMNS, "slack_id")


def compose_messages(
    seats: DataFrame, suppressed_ids: DataFrame, agenda: str, settings: Settings
) -> DataFrame:
    """Return one ``message`` per seated student, along with the fields used to render it."""
    return with_message(
        message_details(seats, suppressed_ids), agenda, settings
    ).select(
        "user_id",
        "slack_id",
        "room",
        "display_name",
        "roommates",
        "notice",
        "delivery_status",
        "message",
    )


def message_details(seats: DataFrame, suppressed_ids: DataFrame) -> DataFrame:
    """Materialize the per-student message fields and delivery status."""
    details = with_delivery_status(with_roommates(seats), suppressed_ids).select(
        "user_id",
        "slack_id",
        "room",
        "seat",
        "display_name",
        "roommates",
        "delivery_status",
    )
    return materialize(details, "message-details")


def with_message(details: DataFrame, agenda: str, settings: Settings) -> DataFrame:
    """Add ``notice`` and the rendered ``message``. Call this last to avoid shuffling the text."""
    wording = settings.wording
    name = F.col("display_name")
    greetings = [
        fill_template(greeting, name=name) for greeting in wording.personal_greetings
    ]
    roommates = fill_template(wording.roommates_sentence, roommates=F.col("roommates"))
    notice = NOTICES_BY_WEEKDAY.get(settings.as_of.weekday())
    links = [f"<{url}|{title}>" for title, url in wording.footer_links.items()]
    message = F.concat_ws(
        "\n",
        pick_phrase(greetings, "user_id", F.lit(settings.as_of), F.lit("greeting")),
        fill_template(wording.room_sentence, room=F.col("room")),
        F.when(F.isnotnull("roommates"), roommates),
        F.lit(f"\n{agenda}"),
        _notice_text(notice, details, settings),
        F.lit("\n".join([wording.footer, *links])),
    )
    return details.withColumns(
        {"notice": F.lit(notice).cast("string"), "message": message}
    )


def queue_messages(outbox: Outbox, messages: DataFrame, settings: Settings) -> None:
    """Queue messages keyed by ``user_id``, since a chat id may be missing or shared."""
    entries = messages.selectExpr(
        "string(user_id) AS recipient_key",
        "slack_id AS channel",
        "message AS text",
        "delivery_status",
    )
    outbox.queue(entries, settings.as_of, STUDENT_KIND)


def _notice_text(notice: str | None, students: DataFrame, settings: Settings) -> Column:
    if notice == "office_hours":
        return F.lit(settings.wording.office_hours_notice)
    if notice == "code_room":
        room = students.agg(code_room(F.count("*"), settings)).scalar()
        return fill_template(settings.wording.code_room_notice, code_room=room)
    return F.lit(None)
