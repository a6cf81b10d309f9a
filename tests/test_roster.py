import json
from datetime import datetime

import pytest

from cohortflow import Settings
from cohortflow.plans.roster import jobs
from cohortflow.sinks.tables import StoredTable
from tests.support import make_course, collect_sorted_rows, make_student_tables

JANUARY = datetime(2023, 1, 10)
MARCH = datetime(2023, 3, 10)

# Three projects of two milestones each; a task ID's digits encode project, milestone and position.
CURRICULUM = {
    "projects": [(0, "Maze"), (1, "Beacon"), (2, "elective")],
    "project_milestones": [
        (p * 10 + m, p, f"stage {m}", m) for p in range(3) for m in range(2)
    ],
    "project_tasks": [
        (p * 100 + m * 10 + t, p * 10 + m, f"task {p}{m}{t}", t)
        for p in range(3)
        for m in range(2)
        for t in range(2)
    ],
}


def test_only_students_who_started_before_today_are_eligible(spark):
    tables = make_student_tables({"Beacon": 5})
    start_times = [
        datetime(2024, 1, 15, 23, 59),
        datetime(2024, 1, 16),
        datetime(2024, 1, 16, 9),
        None,
    ]
    tables["students"] = [
        (n, "enrolled", None, None, ts) for n, ts in enumerate(start_times, start=1)
    ]
    course = make_course(spark, **tables)
    assert collect_sorted_rows(jobs.eligible_students(spark, course), "user_id") == [
        (1,)
    ]
    assert collect_sorted_rows(jobs.roster_exclusions(spark, course)) == [
        (2, "starts_today"),
        (3, "starts_today"),
        (4, "no_start"),
        (5, "not_a_student"),
    ]

    settings = Settings(include_starting_today=True)
    roster_df = jobs.student_roster(spark, course, settings)
    assert dict(collect_sorted_rows(roster_df, "user_id", "progress_status")) == {
        1: "No task completed",
        2: "Starts Today",
    }
    assert 2 not in dict(
        collect_sorted_rows(jobs.roster_exclusions(spark, course, settings))
    )


def test_placeholder_account_filter_matches_exactly_and_keeps_nulls(spark):
    tables = make_student_tables({"Beacon": 3})
    tables["users"] = [(1, "a", "Student"), (2, "b", "student"), (3, "c", None)]
    eligible_df = jobs.eligible_students(spark, make_course(spark, **tables))
    assert collect_sorted_rows(eligible_df, "user_id") == [(2,), (3,)]


def test_unsubmitted_attempt_is_latest_without_fallback_to_earlier_lesson(spark):
    course = make_course(
        spark,
        quiz_scores=[
            {"user_id": 1, "quiz_id": 7, "submitted_at": MARCH},
            {"user_id": 1, "quiz_id": 6},
            {"user_id": 2, "quiz_id": 7, "submitted_at": JANUARY},
            {"user_id": None, "quiz_id": 7},
        ],
        lessons=[(1, 7, "later lesson", 93), (2, 7, "earlier lesson", 3)],
    )
    latest_df = jobs.latest_quiz_lesson(spark, course)
    assert collect_sorted_rows(latest_df, "user_id", "quiz_id", "lesson_name") == [
        (1, 6, None),
        (2, 7, "earlier lesson"),
    ]


@pytest.mark.parametrize(
    "project_order, furthest",
    [(("Maze", "Beacon"), {1: 100, 2: 200}), (("elective", "Beacon"), {1: 11, 2: 111})],
)
def test_furthest_task_uses_curriculum_order_not_completion_time(
    spark, project_order, furthest
):
    completions = [
        (1, 100, JANUARY),
        (1, 11, MARCH),
        (2, 200, JANUARY),
        (2, 111, MARCH),
        (3, 999, MARCH),
    ]
    course = make_course(spark, **CURRICULUM, project_tasks_complete=completions)
    result_df = jobs.furthest_task(spark, course, Settings(project_order=project_order))
    assert dict(collect_sorted_rows(result_df, "user_id", "task_id")) == furthest


def test_progress_statuses_for_second_project(spark):
    cases = [
        ([], "No task completed"),
        ([101], "Milestone Finished"),
        ([11, 100], "Second Project"),
        ([0], "First Project, First Milestone"),
        ([11], "Not Ticked"),
        ([110], "This Milestone"),
    ]
    completions = [
        (user, task) for user, (tasks, _) in enumerate(cases, start=1) for task in tasks
    ]
    tables = make_student_tables({"Maze": 0, "Beacon": len(cases)}) | CURRICULUM
    roster_df = jobs.student_roster(
        spark, make_course(spark, **tables, project_tasks_complete=completions)
    )
    statuses = [
        status
        for _, status in collect_sorted_rows(roster_df, "user_id", "progress_status")
    ]
    assert statuses == [status for _, status in cases]


def test_roster_selects_max_of_multiple_active_projects(spark):
    tables = make_student_tables({"a": 2, "b": 0, "c": 0})
    tables["user_projects"] = [(1, 0, True), (1, 1, True), (1, 2, False), (2, 0, None)]
    roster_df = jobs.student_roster(spark, make_course(spark, **tables))
    assert collect_sorted_rows(roster_df, "user_id", "project_name") == [(1, "b")]


def test_audit_quarantines_duplicate_completions_except_earliest(spark, tmp_path):
    completions = [(1, 0, MARCH, True)] * 3 + [
        (1, 0, JANUARY, False),
        (2, 999, None, None),
    ]
    course = make_course(spark, **CURRICULUM, project_tasks_complete=completions)
    summary_df = jobs.input_audit(spark, course, str(tmp_path))
    assert collect_sorted_rows(summary_df.filter("rows_failed > 0")) == [
        ("repeated_tick", 5, 3),
        ("unknown_task", 5, 1),
    ]
    quarantine_df = StoredTable(spark, f"{tmp_path}/input_quarantine").read()
    assert [
        (check, json.loads(record)["timestamp_completed"], rows_failed)
        for check, record, rows_failed in collect_sorted_rows(
            quarantine_df, "check_name", "record", "rows_failed"
        )
    ] == [("repeated_tick", "2023-03-10 00:00:00.000000", 3), ("unknown_task", None, 1)]
