"""Tests for messages and per-group text exports. All names, wording and links are synthetic."""

from datetime import date

import pytest

from cohortflow import Settings, Wording
from cohortflow.plans.messaging import jobs
from cohortflow.plans.messaging.channels import days_covered
from cohortflow.sinks.outbox import Outbox
from tests.support import make_course, collect_sorted_rows, make_student_tables

AGENDA = [("Recurring", 1, None, "1830", "1930", "Solo")]
WORDING = Wording(
    personal_greetings=["Hi {name}!"],
    group_greetings=["Hi all!"],
    agenda_intros=["Today:"],
    code_room_notice="Puzzles in {code_room}.",
    office_hours_notice="Drop in.",
    footer="Bye.",
    footer_links={"progress": "https://example.org"},
)


@pytest.mark.parametrize(
    "day, notice", [(16, "Drop in.\n"), (17, ""), (18, "Puzzles in 2.\n")]
)
def test_renders_full_student_message(spark, day, notice):
    course = make_course(
        spark, **make_student_tables({"a": 3, "b": 1}), agenda_rows=AGENDA
    )
    settings = Settings(as_of=date(2024, 1, day), wording=WORDING)
    messages = dict(
        collect_sorted_rows(
            jobs.student_messages(spark, course, settings), "user_id", "message"
        )
    )
    suffix = (
        f"\nToday:\n- 1830-1930: Solo\n\n\n{notice}Bye.\n<https://example.org|progress>"
    )
    assert messages[2] == (
        "Hi First2!\nYou are in Room 4 tonight.\n"
        f"You will be working with First1 and First3.\n{suffix}"
    )
    assert messages[4] == f"Hi First4!\nYou are in Room 5 tonight.\n{suffix}"


def test_opt_out_applies_to_all_accounts_with_same_chat_id(spark):
    accounts = [
        ("U1", True),
        ("U1", None),
        ("U2", False),
        ("u3", False),
        (None, True),
        ("x", True),
    ]
    users = [
        {"user_id": n, "slack_id": slack_id, "opted_out": opted_out}
        for n, (slack_id, opted_out) in enumerate(accounts)
    ]
    actual = collect_sorted_rows(
        jobs.recipient_status(spark, make_course(spark, users=users))
    )
    statuses = [status for _, _, status in actual]
    assert statuses == [
        "suppressed",
        "suppressed",
        "send",
        "no_id",
        "no_id",
        "suppressed",
    ]


def test_shared_outbox_writes_are_idempotent(spark, sample, tmp_path):
    outbox_jobs = (
        jobs.instructor_message,
        jobs.channel_agendas_daily,
        jobs.channel_agendas_weekly,
    )
    for as_of in (date(2024, 1, 16), date(2024, 1, 16), date(2024, 1, 17)):
        for job in outbox_jobs:
            job(
                spark,
                sample,
                Settings(as_of=as_of, staff_channel="tutors"),
                str(tmp_path),
            )
    channels = (
        spark.read.parquet(f"{sample}/chat_messages.parquet")
        .select("channel_id")
        .distinct()
    )
    outbox = Outbox(spark, f"{tmp_path}/outbox").read()
    assert dict(collect_sorted_rows(outbox.groupBy("kind").count())) == {
        "staff": 2,
        "agenda": 2 * channels.count(),
        "channel_weekly": 7 * channels.count(),
    }
    assert (
        collect_sorted_rows(outbox.filter("kind = 'staff'"), "channel")
        == [("tutors",)] * 2
    )


def test_days_covered_rejects_unsupported_frequency():
    with pytest.raises(ValueError, match="monthly"):
        days_covered("monthly", Settings())


@pytest.mark.parametrize(
    "job, folder, ending",
    [
        (jobs.group_announcements, "announcements", ""),
        (jobs.staff_briefings, "briefings", ". Lesson: ---"),
    ],
)
def test_group_text_is_ordered_across_part_files_and_overwritten_on_rerun(
    scattered, tmp_path, job, folder, ending
):
    course = make_course(
        scattered, **make_student_tables({"a": 30}), agenda_rows=AGENDA
    )
    for alias in ("Stale", "../Été 23"):
        settings = Settings(wording=WORDING, cohort_aliases={"June 23": alias})
        job(scattered, course, settings, str(tmp_path))

    (partition_dir,) = tmp_path.glob(f"{folder}/day=2024-01-16/group=*")
    parts = sorted(partition_dir.glob("*.txt"))
    expected = "Hi all!\n\nToday:\n- 1830-1930: Solo\n\nTonight's rooms:\n"
    for n in range(30):
        expected += f"- Room {4 + n // 3}\n" if n % 3 == 0 else ""
        expected += f"\t- First{n + 1} Last{n + 1}{ending}\n"
    assert len(parts) > 1
    assert "".join(part.read_text() for part in parts) == expected


def test_weekday_notices_count_rooms_by_configured_grouping(spark):
    course = make_course(spark, **make_student_tables({"a": 9, "b": 7}))
    columns = ("students", "code_room", "next_free_room")
    assert set(collect_sorted_rows(jobs.weekday_notices(spark, course), *columns)) == {
        (16, 5, 8)
    }
    by_cohort = jobs.weekday_notices(spark, course, Settings(grouping="cohort"))
    assert set(collect_sorted_rows(by_cohort, *columns)) == {(16, 6, 9)}
