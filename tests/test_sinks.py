"""Tests for the sinks. All checklist rows and chat messages are synthetic."""

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cohortflow.plans.records.jobs import (
    best_score_upsert,
    checklist_append_extents,
    verification_upsert,
)
from cohortflow.sinks.chat import ChatHistory
from cohortflow.sinks.checklists import ChecklistArchive, LiveChecklist, roll_over
from cohortflow.sinks.outbox import Outbox
from cohortflow.sinks.pages import replace_numbered_page
from cohortflow.sinks.tables import StoredTable
from tests.support import make_course, make_df, read_page, collect_sorted_rows

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


def read_file_contents(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def make_checklist_df(spark, *rows):
    columns = ("session_date", "sheet_row", "comment_text")
    return make_df(
        spark, "filled_checklists", [dict(zip(columns, row)) for row in rows]
    )


def test_replace_overwrites_rows_and_schema(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
    StoredTable(spark, str(tmp_path)).replace(make_df(spark, "a int", [(1,)]))
    StoredTable(spark, str(tmp_path)).replace(make_df(spark, "b string", []))
    table = StoredTable(spark, str(tmp_path))
    assert (table.read().dtypes, table.read().count()) == ([("b", "string")], 0)
    assert len(table.superseded()) == 1


def test_append_matches_columns_by_name_and_preserves_existing_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(make_df(spark, "a int, b int", [(1, 2)]))
    original_files = read_file_contents(tmp_path)
    table.append(make_df(spark, "a int, b int", []))
    with pytest.raises(ValueError, match="no column.* c"):
        table.append(make_df(spark, "a int, c int", [(1, 2)]))
    assert read_file_contents(tmp_path) == original_files

    table.append(make_df(spark, "b int, a int", [(2, 1)]))
    table.append(make_df(spark, "b int", [(5,)]))
    assert collect_sorted_rows(table.read()) == [(None, 5), (1, 2), (1, 2)]
    assert original_files.items() <= read_file_contents(tmp_path).items()


def test_append_allows_nulls_in_initially_non_nullable_column(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(1))
    table.append(make_df(spark, "id bigint", [(None,)]))
    assert collect_sorted_rows(table.read()) == [(None,), (0,)]


def test_read_ignores_uncommitted_writes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises((Py4JJavaError, PySparkException), match="stopped"):
        table.replace(
            spark.range(99).selectExpr("IF(id < 98, id, raise_error('stopped')) AS id")
        )
    table.append(spark.range(5, 9))
    (success_marker,) = tmp_path.glob("batch=*-added-*/_SUCCESS")
    success_marker.unlink()
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.append(spark.range(2, 3))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_outbox_keeps_first_entry_per_key(spark, tmp_path):
    def enqueue(day, kind, *entries):
        entries_df = make_df(
            spark, "recipient_key string, text string, channel string", list(entries)
        )
        Outbox(spark, str(tmp_path)).queue(entries_df, day, kind)

    enqueue(MONDAY, "student")
    enqueue(MONDAY, "student", ("1", "first"))
    enqueue(MONDAY, "student", ("1", "reworded"), ("2", "restarted"))
    enqueue(MONDAY, "staff", ("1", "other kind"))
    enqueue(TUESDAY, "student", ("1", "other day"))
    texts = [
        text
        for (text,) in collect_sorted_rows(Outbox(spark, str(tmp_path)).read(), "text")
    ]
    assert texts == ["first", "other day", "other kind", "restarted"]


def test_overlapping_chat_exports_are_deduplicated(spark, tmp_path):
    messages = [("C", datetime(2024, 1, day, 12)) for day in (1, 2, 2, 3)]
    history = ChatHistory(spark, str(tmp_path))
    for export in (messages[:3], messages[1:], messages, []):
        history.ingest(make_df(spark, "chat_messages", export))
    assert collect_sorted_rows(history.read(), "day") == [
        (date(2024, 1, day),) for day in (1, 2, 3)
    ]
    assert len(list(tmp_path.glob("*/day=*"))) == 3


def test_rearchiving_session_preserves_other_partitions(spark, tmp_path):
    archive = ChecklistArchive(spark, str(tmp_path))
    archive.store(
        make_checklist_df(
            spark, (MONDAY, 2, ""), (MONDAY, 2, ""), (TUESDAY, 2, "a"), (TUESDAY, 3)
        )
    )
    monday_files = read_file_contents(tmp_path / "label=15-1-2024")
    archive.store(make_checklist_df(spark, (TUESDAY, 2, None)))
    comments = collect_sorted_rows(archive.read(), "session_date", "comment_text")
    assert comments == [(MONDAY, ""), (TUESDAY, None)]
    assert (
        monday_files
        and read_file_contents(tmp_path / "label=15-1-2024") == monday_files
    )


@pytest.fixture
def filled(spark, tmp_path):
    live = LiveChecklist(spark, f"{tmp_path}/live")
    live.fill(make_checklist_df(spark, (None, 2, ' late,\n"again" '), (None, 3, None)))
    return live, ChecklistArchive(spark, f"{tmp_path}/archive")


def test_rollover_is_resumable_and_idempotent(filled, tmp_path, monkeypatch):
    live, archive = filled
    with monkeypatch.context() as patch:
        patch.setattr(live, "reset", lambda: None)
        roll_over(live, archive, TUESDAY)
    for _ in range(2):
        roll_over(live, archive, TUESDAY)
    assert collect_sorted_rows(
        archive.read(), "session_date", "sheet_row", "comment_text"
    ) == [
        (MONDAY, 2, ' late,\n"again" '),
        (MONDAY, 3, None),
    ]
    assert len(read_page(tmp_path / "live")) == 1


def test_rollover_recovers_from_partial_archive_or_partial_reset(spark, filled):
    live, archive = filled
    archive.store(make_checklist_df(spark, (MONDAY, 3, None)))
    roll_over(live, archive, TUESDAY)
    live.fill(make_checklist_df(spark, (None, 3, None)))
    roll_over(live, archive, TUESDAY)
    assert (live.read().count(), archive.read().count()) == (0, 2)


def test_rollover_does_not_overwrite_archive_with_newer_checklist(spark, filled):
    live, archive = filled
    roll_over(live, archive, TUESDAY)
    live.fill(make_checklist_df(spark, (None, 2, "")))
    with pytest.raises(FileExistsError):
        roll_over(live, archive, TUESDAY)
    assert (live.read().count(), archive.read().count()) == (1, 2)


def test_rollover_can_skip_archiving(filled):
    live, archive = filled
    roll_over(live, archive, TUESDAY, keep_lines=False)
    assert (live.read().count(), archive.read().count()) == (0, 0)


def test_numbered_rows_are_written_in_order_across_part_files(scattered, tmp_path):
    df = scattered.range(24).selectExpr("id * 7 % 24 + 2 AS row_no")
    replace_numbered_page(df, str(tmp_path), {"row_no": "Row"}, 24, part_rows=2)
    assert read_page(tmp_path) == [["Row"], *([str(row_no)] for row_no in range(2, 26))]
    assert len(list(tmp_path.glob("*.csv"))) == 12


def test_checklist_append_continues_from_last_row(spark, tmp_path):
    def append_and_get_extents(*rows):
        course = make_course(spark).replacing(
            filled_checklists=make_checklist_df(spark, *rows)
        )
        extents_df = checklist_append_extents(spark, course, str(tmp_path))
        return collect_sorted_rows(extents_df, "session_date", "first_row", "last_row")

    monday_rows = [(MONDAY, 2), (MONDAY, 9)]
    assert (
        append_and_get_extents(*monday_rows)
        == append_and_get_extents(*monday_rows)
        == [(MONDAY, 2, 3)]
    )
    assert append_and_get_extents(*monday_rows, (TUESDAY, 2)) == [
        (MONDAY, 2, 3),
        (TUESDAY, 4, 4),
    ]

    late_arriving_date = date(2024, 1, 11)
    assert append_and_get_extents(
        (TUESDAY, 2), (MONDAY, 5), (late_arriving_date, 2)
    ) == [
        (late_arriving_date, 5, 5),
        (MONDAY, 2, 3),
        (MONDAY, 6, 6),
        (TUESDAY, 4, 4),
    ]


def test_best_score_upsert_is_idempotent(spark, awkward, tmp_path):
    first_df, second_df = (
        best_score_upsert(spark, awkward, output_dir=str(tmp_path)) for _ in range(2)
    )
    assert collect_sorted_rows(first_df.drop("action")) == collect_sorted_rows(
        second_df.drop("action")
    )
    assert set(collect_sorted_rows(second_df, "action")) == {("rejected",)}


def test_late_arriving_attempts_are_upserted(spark, tmp_path):
    def make_attempts(*rows):
        return [
            (user, 1, 0, score, 10.0, None, datetime(2023, 3, day))
            for user, score, day in rows
        ]

    def run_upsert(source, **options):
        merged_df = best_score_upsert(
            spark, source, output_dir=str(tmp_path), **options
        )
        return collect_sorted_rows(
            merged_df.selectExpr("user_id", "score", "day(submitted_at)", "action")
        )

    run_upsert(make_course(spark, quiz_scores=make_attempts((1, 3.0, 9), (2, 5.0, 9))))
    late_attempts = make_attempts((1, 9.0, 2), (2, 5.0, 2), (3, 1.0, 2))
    assert run_upsert(make_course(spark, quiz_scores=late_attempts)) == [
        (1, 9.0, 2, "updated"),
        (2, 5.0, 2, "updated"),
        (3, 1.0, 2, "inserted"),
    ]
    make_df(spark, "quiz_scores", make_attempts((3, 2.0, 1))).write.parquet(
        f"{tmp_path}/batch"
    )
    actions = [
        row[-1] for row in run_upsert("no source is read", updates=f"{tmp_path}/batch")
    ]
    assert actions == ["untouched", "untouched", "updated"]


def test_late_arriving_verification_is_upserted(spark, tmp_path):
    completions = [
        (1, 1, datetime(2023, 3, 1), False),
        (1, 1, datetime(2023, 3, 2), True),
    ]
    for batch in (completions[:1], completions):
        course = make_course(spark, project_tasks_complete=batch)
        merged_df = verification_upsert(spark, course, output_dir=str(tmp_path))
    assert collect_sorted_rows(merged_df) == [
        (1, 1, datetime(2023, 3, 1), True, "updated")
    ]
