"""Tests for channel and opt-out lists, send order and requester matching. All data is synthetic."""

from datetime import datetime

from cohortflow.plans.messaging.jobs import channel_agendas_daily, message_dispatch
from cohortflow.plans.support.jobs import requester_accounts, support_digest
from cohortflow.sinks.outbox import Outbox
from tests.support import (
    make_course,
    make_df,
    read_page,
    collect_sorted_rows,
    make_student_tables,
)


def make_requests(*texts, channel="C-old"):
    return [
        (channel, datetime(2024, 1, 15, n), None, "B_SUPPORT", t)
        for n, t in enumerate(texts)
    ]


def test_messages_are_queued_once_in_channel_list_and_seat_order(spark, tmp_path):
    chat_ids = ["U1", "U2", None, "U1", "junk"]
    users = [
        (n, f"first{n}", "last", None, None, id_)
        for n, id_ in enumerate(chat_ids, start=1)
    ]
    chat = make_requests("Ann (a): help") + make_requests(
        "Bo (a): help", channel="C-unlisted"
    )
    course = make_course(
        spark, **make_student_tables({"a": 5}) | {"users": users, "chat_messages": chat}
    )
    (tmp_path / "channels.txt").write_bytes(b"C-old\r\n\r\nC-new\r\nC-old\r\n")
    lists = {
        "channels": f"{tmp_path}/channels.txt",
        "opt_outs": make_df(
            spark, "id string", [("U2",), ("U2",), ("u1",), ("junk",), (None,)]
        ),
    }

    channel_agendas_daily(
        spark, course, output_dir=f"{tmp_path}/alone", channels=lists["channels"]
    )
    assert collect_sorted_rows(
        Outbox(spark, f"{tmp_path}/alone/outbox").read(), "channel"
    ) == [
        ("C-new",),
        ("C-old",),
    ]
    digests = support_digest(spark, course, channels=lists["channels"])
    assert collect_sorted_rows(digests, "channel_id", "requests") == [
        ("C-new", 0),
        ("C-old", 1),
    ]

    for _ in range(2):
        queued = message_dispatch(spark, course, output_dir=str(tmp_path), **lists)
    for entries in (queued, Outbox(spark, f"{tmp_path}/outbox").read()):
        assert collect_sorted_rows(
            entries, "kind", "recipient_key", "delivery_status", "send_no"
        ) == [
            ("agenda", "C-new", "send", 2),
            ("agenda", "C-old", "send", 1),
            ("digest", "C-new", "send", 2),
            ("digest", "C-old", "send", 1),
            ("student", "1", "send", 1),
            ("student", "2", "suppressed", None),
            ("student", "3", "no_id", None),
            ("student", "4", "send", 2),
            ("student", "5", "suppressed", None),
        ]
    page = read_page(tmp_path / "unreachable")
    assert [row[:3] for row in page] == [["User", "Name", "Room"], ["3", "First3", "4"]]


def test_requesters_are_matched_by_name_and_disambiguated_by_project(spark):
    names = [
        ("Kim", "Lee"),
        (" KIM ", "lee"),
        ("Kim", "Lee"),
        ("Éva", None),
        (None, None),
    ]
    tables = make_student_tables({"a": 2, "b": 3}) | {
        "users": [(n, *name) for n, name in enumerate(names, start=1)],
        "chat_messages": make_requests(
            "kim\xa0 LEE (b): x (a)",
            "Kim Lee (a): x",
            "Kim Lee (b",
            "éva (a)",
            "Eva (b)",
            " (b)",
        ),
    }
    matches = requester_accounts(spark, make_course(spark, **tables))
    assert [
        row[1:] for row in collect_sorted_rows(matches, "ts", *matches.columns[4:])
    ] == [
        (3, 1, 3, 5),
        (3, 2, None, None),
        (3, 0, None, None),
        (1, 0, 4, 5),
        (0, 0, None, None),
        (0, 0, None, None),
    ]
