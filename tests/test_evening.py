from datetime import date, datetime

import pytest

from cohortflow import Settings
from cohortflow.plans.evening import jobs
from cohortflow.plans.reports.jobs import attendance_sheet, progress_report_export
from cohortflow.sinks.checklists import ChecklistArchive, LiveChecklist
from cohortflow.sinks.outbox import Outbox
from cohortflow.sources.course import open_course
from cohortflow.sources.schemas import MissingColumnError
from cohortflow.streaming.jobs import stream_roster
from tests.support import (
    make_course,
    read_page,
    collect_sorted_rows,
    make_student_tables,
)

PROGRESS_HEADER = ["Name", "Last Name", "Project Name", "Milestone", "Task"]


def read_outputs(spark, output_dir):
    return (
        read_page(output_dir / "progress"),
        read_page(output_dir / "checklist"),
        collect_sorted_rows(spark.read.parquet(f"{output_dir}/rooms")),
        collect_sorted_rows(Outbox(spark, f"{output_dir}/outbox").read()),
    )


def test_daily_run_is_idempotent_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    course = make_course(spark, **make_student_tables({"a": 9, "b": 7}))
    settings = Settings(grouping="cohort", room_size=5, first_room=20)
    clean_dir = tmp_path / "clean"
    retry_dir = tmp_path / "restarted"
    summary = collect_sorted_rows(
        jobs.daily_session_run(spark, course, settings, str(clean_dir))
    )
    assert summary == [("Amber", 16, 16, 16, 3, 20, 22, 16, 0, 0)]

    def queue_subset_then_fail(outbox, messages, settings, queue=jobs.queue_messages):
        queue(outbox, messages.filter("user_id <= 6"), settings)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "queue_messages", queue_subset_then_fail)
        jobs.daily_session_run(spark, course, settings, str(retry_dir))
    for _ in range(2):
        assert (
            collect_sorted_rows(
                jobs.daily_session_run(spark, course, settings, str(retry_dir))
            )
            == summary
        )
        assert read_outputs(spark, retry_dir) == read_outputs(spark, clean_dir)


def test_daily_run_from_live_tables_does_not_require_logs(spark, awkward, tmp_path):
    live_dir = tmp_path / "live"
    logs_output = tmp_path / "from_logs"
    live_output = tmp_path / "from_live"
    invalid_df = spark.range(0)
    without_logs = open_course(spark, awkward).replacing(
        quiz_scores=invalid_df, project_tasks_complete=invalid_df
    )
    with pytest.raises(FileNotFoundError, match="no stream"):
        jobs.daily_session_run(spark, without_logs, live_dir=str(live_dir))

    stream_roster(spark, awkward, output_dir=str(live_dir))
    jobs.daily_session_run(
        spark, without_logs, output_dir=str(live_output), live_dir=str(live_dir)
    )
    jobs.daily_session_run(spark, awkward, output_dir=str(logs_output))
    assert read_outputs(spark, live_output) == read_outputs(spark, logs_output)


def test_missing_column_fails_before_writing_output(spark, tmp_path):
    course = make_course(spark, **make_student_tables({"a": 1}))
    course = course.replacing(agenda_rows=course.table("agenda_rows").drop("starts"))
    with pytest.raises(MissingColumnError, match="starts"):
        jobs.daily_session_run(spark, course, output_dir=str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_progress_export_is_sorted_and_overwrites_stale_rows(scattered, tmp_path):
    course = make_course(
        scattered,
        **make_student_tables({"Beacon": 20, "Harbour": 1}),
        project_milestones=[(1, 0, "Start", 0)],
        project_tasks=[(1, 1, 'Say "hi", twice', 0)],
        project_tasks_complete=[(1, 1, datetime(2023, 7, 1))],
    )
    progress_report_export(scattered, course, output_dir=str(tmp_path))
    assert read_page(tmp_path / "progress") == [
        PROGRESS_HEADER,
        ["first21", "last21", "Harbour", "---", "---"],
        *([f"first{n}", f"last{n}", "Beacon", "---", "---"] for n in range(2, 21)),
        ["first1", "last1", "Beacon", "Start", 'Say "hi", twice'],
    ]
    progress_report_export(scattered, make_course(scattered), output_dir=str(tmp_path))
    assert read_page(tmp_path / "progress") == [PROGRESS_HEADER]


@pytest.mark.parametrize(
    "spoil, rows",
    [
        (lambda df: df.filter("user_id = 1"), 1),
        (lambda df: df.union(df.filter("user_id = 1")), 9),
    ],
)
def test_detects_missing_or_duplicate_rows_when_names_are_identical(
    spark, monkeypatch, spoil, rows
):
    same_name_users = {"users": [(n, "Kim", "Lee") for n in range(1, 9)]}
    course = make_course(spark, **make_student_tables({"a": 8}) | same_name_users)

    def write_corrupted(df, *args, write=jobs.replace_page):
        write(spoil(df), *args)

    monkeypatch.setattr(jobs, "replace_page", write_corrupted)
    summary = jobs.daily_session_run(spark, course)
    assert collect_sorted_rows(summary, "progress_rows", "messages") == [(rows, 8)]
    with pytest.raises(RuntimeError, match="progress page"):
        jobs.daily_session_run(spark, course, Settings(grouping="cohort"))


@pytest.mark.parametrize("job", [attendance_sheet, jobs.daily_session_run])
def test_archives_filled_checklist_once_and_skips_blank_checklist(
    scattered, tmp_path, job
):
    course = make_course(scattered, **make_student_tables({"a": 12}))
    checklist = LiveChecklist(scattered, f"{tmp_path}/checklist")
    archive = ChecklistArchive(scattered, f"{tmp_path}/checklist_archive")
    sheet_df = attendance_sheet(scattered, course, output_dir=str(tmp_path))
    checklist.show(
        sheet_df.selectExpr("* EXCEPT (is_here)", "row_no = 13 AS is_here"), 12
    )

    for _ in range(2):
        job(scattered, course, output_dir=str(tmp_path), archive_first=True)
    assert collect_sorted_rows(
        archive.read(), "sheet_row", "email", "is_here", "session_date"
    ) == [
        (row, email, row == 13, date(2024, 1, 15))
        for row, email in collect_sorted_rows(sheet_df, "row_no", "email")
    ]
    assert checklist.has_lines() and not checklist.is_filled_in()


def test_daily_run_applies_channel_and_opt_out_lists(spark, tmp_path):
    (tmp_path / "channels").write_text("C-new\n")
    (tmp_path / "opt-outs").write_text("U2\n")
    list_paths = {
        "channels": f"{tmp_path}/channels",
        "opt_outs": f"{tmp_path}/opt-outs",
    }
    course = make_course(spark, **make_student_tables({"a": 3}))
    summary = jobs.daily_session_run(
        spark, course, output_dir=str(tmp_path), **list_paths
    )
    assert collect_sorted_rows(summary, "messages", "to_send", "suppressed") == [
        (3, 2, 1)
    ]
    posts = Outbox(spark, f"{tmp_path}/outbox").read().filter("kind <> 'student'")
    assert collect_sorted_rows(posts, "kind", "channel") == [
        ("agenda", "C-new"),
        ("digest", "C-new"),
    ]
