"""Check jobs against hand-computed results on small synthetic inputs: ties, nulls and boundaries."""

from datetime import date, datetime, timedelta

import pytest

from cohortflow.cli import JOBS
from tests.support import make_course, collect_sorted_rows, make_student_tables

# Beacon's task order, split by milestone, is 12, 11, 13 | 21, 22. Task 99 is orphaned (no project).
CURRICULUM = {
    "projects": [(1, "Beacon"), (2, "Harbour"), (3, "Empty")],
    "project_milestones": [
        (10, 1, "Start", 0, 2),
        (20, 1, "End", 1, None),
        (30, 2, "Dock", 0, 1),
    ],
    "project_tasks": [
        (11, 10, "b", 1),
        (12, 10, "a", 0),
        (13, 10, "c", None),
        (21, 20, "d", 0),
        (22, 20, "e", 0),
        (31, 30, "f", 0),
        (99, 77, "lost", 0),
    ],
}
ONE_MICROSECOND = timedelta(microseconds=1)


def january(day, *time_parts):
    return datetime(2024, 1, day, *time_parts)


def make_completions(**tasks_by_user):
    return [
        (int(user_key[1:]), task_id)
        for user_key, task_ids in tasks_by_user.items()
        for task_id in task_ids
    ]


def make_checklist_row(day, sheet_row, email=None, **fields):
    return {
        "session_date": date(2024, 1, day),
        "sheet_row": sheet_row,
        "email": email,
        **fields,
    }


def make_message(ts, text=None, bot_id="B_SUPPORT", **fields):
    return {"channel_id": "C", "ts": ts, "text": text, "bot_id": bot_id, **fields}


@pytest.fixture
def run(spark):
    """Return a helper that runs a job on the curriculum and given tables and collects its rows."""

    def run_job(job_name, columns="*", **tables):
        return collect_sorted_rows(
            JOBS[job_name](spark, make_course(spark, **CURRICULUM | tables)),
            *columns.split(),
        )

    return run_job


def test_curriculum_outline(run):
    columns = "row_no task_id opens_milestone closes_milestone closes_project"
    assert run("curriculum_outline", columns) == [
        (1, 12, True, False, False),
        (2, 11, False, False, False),
        (3, 13, False, True, False),
        (4, 21, True, False, False),
        (5, 22, False, True, True),
        (6, 31, True, True, True),
    ]


def test_next_task(run):
    enrolments = [
        *((user_id, 1, True) for user_id in (1, 1, 2, 3, 4)),
        (5, 1, None),
        (5, 3, True),
    ]
    completions = make_completions(u1=[31], u2=[11], u3=[13, 13], u4=[22], u5=[12])
    assert run(
        "next_task", user_projects=enrolments, project_tasks_complete=completions
    ) == [
        (1, 1, None, 12, "not_started"),
        (2, 1, 11, 13, "same_milestone"),
        (3, 1, 13, 21, "next_milestone"),
        (4, 1, 22, None, "project_finished"),
    ]


def test_enrolment_progress(run):
    enrolments = [(1, 1, False), (1, 1, True), (1, 2, None), (1, 3, True), (1, 8, True)]
    completions = [(1, 11, None, False), (1, 11, None, True), (1, 21, None, None)]
    assert run(
        "enrolment_progress",
        user_projects=enrolments,
        project_tasks_complete=completions,
    ) == [
        (1, 1, True, 5, 2, 1, 2, 0.4),
        (1, 2, False, 1, 0, 0, 0, 0.0),
        (1, 3, True, 0, 0, 0, 0, None),
    ]


def test_task_funnel(run):
    assert run(
        "task_funnel",
        project_tasks_complete=make_completions(u1=[12, 12], u2=[12, 13], u3=[21]),
    ) == [
        (11, 1, 2, 0, 0, 2),
        (12, 1, 1, 2, 1, 3),
        (13, 1, 3, 1, 1, 2),
        (21, 1, 4, 1, 1, 1),
        (22, 1, 5, 0, 0, 0),
        (31, 2, 1, 0, 0, 0),
    ]


def test_assigned_task_completions(run):
    rows = run(
        "assigned_task_completions",
        user_projects=[(1, 1, False), (1, 1, None)],
        project_tasks_complete=make_completions(u1=[13, 13, 31, 99], u2=[13]),
    )
    assert rows == [(1, 13, "Beacon", "Start", 0, "c", None, None, None)] * 2


def test_previous_milestone_completions(run):
    completions = [
        (1, 11, january(3)),
        (1, 11, january(2)),
        *make_completions(u1=[11, 12, 21], u2=[11], u3=[22]),
    ]
    assert run(
        "previous_milestone_completions", project_tasks_complete=completions
    ) == [
        (1, 11, "Beacon", 0, 3, january(2)),
        (1, 12, "Beacon", 0, 1, None),
    ]


def test_progress_history(run):
    december = datetime(2023, 12, 1)
    completions = [
        (1, 21, december - ONE_MICROSECOND),
        (1, 11, december),
        (1, 21, december),
        (1, 22, january(1)),
    ]
    assert run(
        "progress_history",
        project_tasks_complete=[*completions, (1, 31), (1, 99, december)],
    ) == [
        (1, date(2023, 12, 1), 1, 1, 21),
        (1, date(2024, 1, 1), 2, 1, 21),
    ]


def test_milestone_durations(run):
    completions = [
        (user_id, task_id, january(1)) for user_id in (1, 2, 3) for task_id in (11, 12)
    ]
    completions += [
        (1, 13, january(3)),
        (1, 13, january(9)),
        (2, 13, january(5, 12)),
        (3, 13, None),
    ]
    assert run("milestone_durations", project_tasks_complete=completions) == [
        (10, 2, 2, 3.25, pytest.approx(4.25), 1),
        (20, None, 0, None, None, None),
        (30, 1, 0, None, None, 0),
    ]


def test_verification_upsert(run):
    cutoff = datetime(2023, 12, 1)
    before_cutoff = cutoff - ONE_MICROSECOND
    existing_rows = [
        (1, task_id, before_cutoff, verified)
        for task_id, verified in enumerate([False, False, True, None, False])
    ]
    updates = [(1, 0, cutoff, True), (1, 0, cutoff, False), (1, 1, None, None)]
    updates += [(1, 2, cutoff, False), (1, 3, cutoff, True), (1, 5, cutoff, True)]
    assert run(
        "verification_upsert", project_tasks_complete=existing_rows + updates
    ) == [
        (1, 0, before_cutoff, True, "updated"),
        (1, 1, before_cutoff, None, "updated"),
        (1, 2, before_cutoff, True, "rejected"),
        (1, 3, before_cutoff, None, "rejected"),
        (1, 4, before_cutoff, False, "untouched"),
        (1, 5, None, True, "inserted"),
    ]


def test_lesson_at_completion(run):
    submitted_at_by_quiz = {
        7: january(2),
        8: january(2),
        9: january(2) + ONE_MICROSECOND,
        10: None,
    }
    rows = run(
        "lesson_at_completion",
        project_tasks_complete=[
            (1, 5, january(2)),
            (1, 5, january(9)),
            (2, 5, january(2)),
            (3, 5),
        ],
        quiz_scores=[
            (1, quiz_id, 0, None, None, None, ts)
            for quiz_id, ts in submitted_at_by_quiz.items()
        ],
        lessons=[(1, 8, "x", None), (2, 8, "y", 4), (3, 8, "z", 6)],
    )
    assert rows == [
        (1, 5, january(2), 8, january(2), 4),
        (2, 5, january(2), None, None, None),
    ]


def test_quiz_profile(run):
    attempts = [
        (1, 1, 0, 3.0, 4.0),
        (1, 1, 0, 3.0, 4.0),
        (1, 1, 1, 1.0, 4.0),
        (1, 2, 0, 1.0, 4.0),
    ]
    attempts += [
        (1, 3, 0, 5.0, 4.0),
        (1, 4, 0, 0.0, 0.0),
        (2, 1, 0, None, 4.0),
        (None, 1),
    ]
    assert run("quiz_profile", quiz_scores=attempts) == [
        (1, 5, 4, 1, 0.5, 0.25),
        (2, 1, 1, 0, None, 0.0),
    ]


def test_lesson_difficulty(run):
    attempts = [
        (1, 4.0, 1),
        (1, 2.0, 1),
        (1, 0.0, 2),
        (2, 4.0, 3),
        (2, 4.0, 3),
        (3, 5.0, 1),
    ]
    rows = run(
        "lesson_difficulty",
        quiz_scores=[
            (user_id, 7, 0, score, 4.0, None, january(day))
            for user_id, score, day in attempts
        ],
        lessons=[(1, 7), (2, 7), (3, None)],
    )
    assert rows == [(1, 2, 1, 0.75), (2, 2, 1, 0.75), (3, 0, 0, None)]


def test_stalled_students(run):
    completions = [
        (1, 5, january(3) - ONE_MICROSECOND),
        (2, 5, january(3)),
        (3, 5, january(16)),
    ]
    rows = run(
        "stalled_students",
        "user_id last_task_at idle_days",
        **make_student_tables({"a": 4}),
        project_tasks_complete=completions,
        quiz_scores=[{"user_id": 4, "quiz_id": 1, "landed_at": january(15)}],
    )
    assert rows == [(1, january(3) - ONE_MICROSECOND, 14), (3, None, 225)]


def test_cohort_retention(run):
    start_times = [january(1, 12), january(8), None]
    activity = [
        (1, january(1)),
        (1, january(8) - ONE_MICROSECOND),
        (1, january(15)),
        (2, january(7)),
    ]
    rows = run(
        "cohort_retention",
        students=[
            (n, "paused", None, None, started_at)
            for n, started_at in enumerate(start_times, start=1)
        ],
        project_tasks_complete=[
            (user_id, 5, ts) for user_id, ts in [*activity, (3, january(1))]
        ],
        quiz_scores=[{"user_id": 2, "quiz_id": 1, "landed_at": january(22)}],
    )
    assert rows == [(date(2024, 1, 1), 0, 2, 1, 0.5), (date(2024, 1, 1), 2, 2, 2, 1.0)]


def test_roster_changes(run):
    tables = make_student_tables({"unused": 0, "Beacon": 4})
    tables["students"][3] = (4, "enrolled", None, "June 23", january(9))
    completions = [
        (1, 13, january(9)),
        (2, 13, january(9) - ONE_MICROSECOND),
        (3, 13, None),
    ]
    assert run("roster_changes", **tables, project_tasks_complete=completions) == [
        (
            1,
            "moved",
            None,
            "Start",
            None,
            "c",
            "No task completed",
            "Milestone Finished",
        ),
        (4, "joined", None, None, None, None, None, "No task completed"),
    ]


def test_linked_accounts(run):
    contacts = [
        ("A@x ", "U1"),
        ("a@x", "U2"),
        (None, "U2"),
        ("none", "u3"),
        ("none", "u3"),
    ]
    users = [
        (n, None, None, None, *contact) for n, contact in enumerate(contacts, start=1)
    ]
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    assert run("linked_accounts", users=users) == expected


def test_distinct_groups(run):
    tables = make_student_tables({"Maze": 3, "Beacon": 3, "Harbour": 7, "Lantern": 1})
    expected = [("Beacon", 6, 1), ("Harbour", 7, 2), ("Lantern", 1, 1)]
    assert run("distinct_groups", "group_name students rooms", **tables) == expected


def test_roommate_phrases(run):
    names = [
        ("kim", None),
        ("KIM", "---"),
        ("x", "jo, ann"),
        (None, None),
        ("solo", ""),
    ]
    users = [
        (n, first_name, "l", preferred_name)
        for n, (first_name, preferred_name) in enumerate(names, start=1)
    ]
    assert run(
        "roommate_phrases", **make_student_tables({"a": 4, "b": 1}) | {"users": users}
    ) == [
        (1, 4, "Kim", 3, "Kim, Jo, ann, and ---"),
        (2, 4, "Kim", 3, "Kim, Jo, ann, and ---"),
        (3, 4, "Jo, ann", 3, "Kim, Kim, and ---"),
        (4, 4, "---", 3, "Kim, Kim, and Jo, ann"),
        (5, 5, "", 0, None),
    ]


def test_progress_summary(run):
    tables = make_student_tables({"a": 2})
    tables["students"][1] = (2, "enrolled", None, None, january(1))
    tables["users"][1] = (2, "no", "chat id")
    rows = run("progress_summary", **tables)
    assert set(rows) == {
        (project, cohort, status, students, reachable)
        for project in (None, "a")
        for status in (None, "No task completed")
        for cohort, students, reachable in [
            (None, 2, 1),
            ("June 23", 1, 1),
            ("---", 1, 0),
        ]
    }
    assert len(rows) == 12


def test_event_descriptions(run):
    cases = [("Demos", None), ("Presentations", None), ("Q&A", "Any"), ("Q&A", "any")]
    rows = [
        (tab, n, None, None, None, "N", "H", "do", None, project)
        for n, (tab, project) in enumerate([*cases, ("Workshops", None)])
    ]
    room_phrase = "will be hosted in room 3. "
    assert [row[-1] for row in run("event_descriptions", agenda_rows=rows)] == [
        f"Demo hosted by H: N. H will show you do. The demo {room_phrase}Difficulty: ",
        "N hosted by H. H will do",
        f"Q&A with H. H will do. The session {room_phrase}",
        f"N hosted by H. If you are on the any project, H will help you do. The session {room_phrase}",
    ]


def test_agenda_clashes(run):
    events = [
        ("Demos", 1, "2024-01-16", "930", "1030 (moved)", "n", ""),
        ("Q&A", 2, "1/16/2024", "1029", "1100", "n", "Kim"),
        ("Presentations", 3, "2024-01-16", "1000", "1045", "n", "Kim"),
        ("Presentations", 4, "2024-01-16", "0900", "1000", "n", ""),
        ("Demos", 5, "2024-01-16", "1100", "1200", "n", "Kim"),
        ("Demos", 6, "2024-01-16", "1000", "1060", "n", "Kim"),
        ("Demos", 7, "2024-01-17", "1000", "1100", "n", "Kim"),
    ]
    assert run("agenda_clashes", agenda_rows=events) == [
        ("Demo", 1, "Q&A", 2, date(2024, 1, 16), 1, True, False),
        ("Presentation", 3, "Q&A", 2, date(2024, 1, 16), 16, False, True),
    ]


def test_support_requests(run):
    messages = [make_message(january(1), "\xa0Kim  Lee\t(a) (b)", reactions=[])] * 2
    messages += [
        make_message(january(2)),
        make_message(january(3), "no bracket", latest_reply="1.0"),
    ]
    messages += [make_message(january(4), "Kim (a)", bot_id="b_support")]
    expected = [("", False), ("Kim  Lee", True), ("no bracket", True)]
    assert (
        run("support_requests", "requester answered", chat_messages=messages)
        == expected
    )


def test_support_response_times(run):
    def make_reply(request_ts, delay_seconds):
        return make_message(
            request_ts + timedelta(seconds=delay_seconds),
            bot_id=None,
            thread_ts=request_ts,
        )

    first_ts = january(1, 9)
    second_ts = january(1, 23, 59)
    unanswered_ts = january(2, 9)
    messages = [
        make_message(first_ts, reactions=[]),
        make_message(second_ts),
        make_message(second_ts),
        make_message(unanswered_ts),
    ]
    messages += [
        make_reply(first_ts, 0.5),
        make_reply(first_ts, 9),
        make_reply(second_ts, 120),
        make_reply(unanswered_ts, -5),
    ]
    assert run("support_response_times", chat_messages=messages) == [
        ("C", date(2024, 1, 1), 2, 1, 2, 60.25, 120.0),
        ("C", date(2024, 1, 2), 1, 0, 0, None, None),
    ]


def test_approx_frequent_requesters(run):
    texts = ["Kim (a)", " Kim(b)", "Kim", "kim (a)", *["(nameless)"] * 2996]
    messages = [
        make_message(january(1) + n * ONE_MICROSECOND, text)
        for n, text in enumerate(texts)
    ]
    messages += [messages[3]] * 5
    assert run("approx_frequent_requesters", chat_messages=messages) == [
        ("Kim", 3, 3000)
    ]


def test_checklist_archive(run):
    commented_row = make_checklist_row(2, 2, is_here=True, comment_text=' "é",\n😀')
    rows = [
        commented_row,
        commented_row,
        make_checklist_row(2, 5, comment_text=""),
        make_checklist_row(15, 2, is_here=False),
    ]
    assert run("checklist_archive", filled_checklists=rows) == [
        (date(2024, 1, 2), "2-1-2024", 2, 1, 1, 1, 7),
        (date(2024, 1, 15), "15-1-2024", 1, 0, 0, 0, 0),
    ]


def test_attendance_record(run):
    attendance_by_day = {1: False, 3: None, 4: False, 8: False}
    rows = [
        make_checklist_row(day, 2, "a@x", is_here=is_present)
        for day, is_present in attendance_by_day.items()
    ]
    rows += [
        make_checklist_row(4, 3, " A@X ", is_here=True),
        make_checklist_row(1, 3, "b@x"),
        make_checklist_row(1, 4, "---", is_here=True),
    ]
    assert run("attendance_record", filled_checklists=rows) == [
        ("a@x", 4, 1, 0.25, 2, 1, date(2024, 1, 4)),
        ("b@x", 1, 0, 0.0, 1, 1, None),
    ]


def test_tick_reconciliation(run):
    reported_updates = [
        make_checklist_row(10, n, email, updated_tasks=True)
        for n, email in enumerate(["A@x", "b@x", "-"])
    ]
    completions = [
        (1, 1, january(4)),
        (2, 1, january(5)),
        (2, 2, january(11) - ONE_MICROSECOND),
    ]
    completions += [
        (3, 1, january(4) - ONE_MICROSECOND),
        (3, 2, january(11)),
        (3, 3, None),
    ]
    rows = run(
        "tick_reconciliation",
        "sheet_row accounts tasks_ticked verdict",
        users=[
            {"user_id": n + 1, "email": e}
            for n, e in enumerate(["a@x", " a@X", "b@x", "-"])
        ],
        filled_checklists=[
            *reported_updates,
            reported_updates[0],
            make_checklist_row(10, 9, "a@x"),
        ],
        project_tasks_complete=completions,
    )
    assert rows == [
        (0, 2, 2, "confirmed"),
        (1, 1, 0, "unconfirmed"),
        (2, 0, 0, "no_account"),
    ]
