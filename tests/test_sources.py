"""Tests for the source readers. All files, chat messages and credentials are synthetic."""

import json
from datetime import date, datetime
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from cohortflow.plans.roster.jobs import student_roster
from cohortflow.sinks.pages import csv_writer
from cohortflow.sinks.snapshots import export_snapshots
from cohortflow.sources.chat import read_chat_export
from cohortflow.sources.course import open_course
from cohortflow.sources.csv_files import read_csv
from cohortflow.sources.recurring import to_agenda_rows, read_recurring_agendas
from cohortflow.sources.schemas import SCHEMAS, MissingColumnError
from cohortflow.sources.sheets import Workbook, read_event_tabs
from cohortflow.sources.snapshots import (
    read_snapshot,
    snapshot_course,
)
from tests.support import make_course, make_df, collect_sorted_rows

SPARK_ERRORS = (Py4JJavaError, PySparkException)


def test_tables_conform_to_schema_and_reject_missing_columns(spark, tmp_path):
    projects_df = make_df(spark, "extra int, NAME string, id int", [(0, "Maze", 1)])
    projects_df.write.parquet(f"{tmp_path}/projects.parquet")
    make_df(spark, "id bigint", [(1,)]).write.parquet(f"{tmp_path}/lessons.parquet")
    course = open_course(spark, str(tmp_path))
    assert course.table("projects").dtypes == [("id", "bigint"), ("name", "string")]
    with pytest.raises(MissingColumnError, match="quiz_id, name, idx"):
        course.tables("projects", "lessons")


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    characters = 'a ",\n\r\\#\t\0\N{BYTE ORDER MARK}'
    texts = [None, "", "None", "\\N", *map("".join, product(characters, repeat=3))]
    df = make_df(
        spark, "a string, n int, b string", [(t, n, t) for n, t in enumerate(texts)]
    )
    csv_writer(df).csv(f"{tmp_path}/texts")
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/texts", dict(df.dtypes))
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("start", ["", "\N{BYTE ORDER MARK}"])
@pytest.mark.parametrize("extra", ["", ",note"])
def test_external_snapshot_columns_are_matched_by_header(
    spark, tmp_path, line_end, start, extra
):
    lines = [
        f"{start},verified,task_id,user_id,timestamp_completed",
        "0,True,7,9007199254740993,2023-03-12 02:30:00.000001",
        "1,,8,2,2023-03-12 02:30:00",
        "2,False,9,3,",
    ]
    text = "".join(line + extra + line_end for line in lines)
    (tmp_path / "project_tasks_complete.csv").write_bytes(text.encode())
    assert collect_sorted_rows(
        read_snapshot(spark, str(tmp_path), "project_tasks_complete")
    ) == [
        (2, 8, datetime(2023, 3, 12, 2, 30), None),
        (3, 9, None, False),
        (9007199254740993, 7, datetime(2023, 3, 12, 2, 30, 0, 1), True),
    ]


@pytest.mark.parametrize("no_time", ["soon", "1830"])
def test_invalid_csv_raises(spark, tmp_path, no_time):
    (tmp_path / "a.csv").write_text(f"id,at\n1,{no_time}\n")
    with pytest.raises(MissingColumnError, match="name"):
        read_csv(spark, str(tmp_path), {"id": "int", "name": "string"})
    with pytest.raises(SPARK_ERRORS, match=no_time):
        read_csv(spark, str(tmp_path), {"at": "timestamp_ntz"}).collect()
    (tmp_path / "b.csv").write_text("at,id\n2,3\n")
    with pytest.raises(SPARK_ERRORS, match="header"):
        read_csv(spark, str(tmp_path), {"id": "string", "at": "string"}).collect()


def test_failed_export_keeps_previous_snapshots_active(spark, tmp_path):
    for user in (1, 2):
        export_snapshots(make_course(spark, users=[(user,)]), str(tmp_path))
    failing_df = make_df(spark, "lessons", [(1,)]).withColumn(
        "name", F.expr("raise_error('gone')")
    )
    with pytest.raises(SPARK_ERRORS, match="gone"):
        export_snapshots(
            make_course(spark, users=[(3,)]).replacing(lessons=failing_df),
            str(tmp_path),
        )
    assert collect_sorted_rows(
        snapshot_course(spark, str(tmp_path)).table("users"), "user_id"
    ) == [(2,)]


def test_tabs_are_selected_by_name_or_index_and_unioned_by_header(spark, tmp_path):
    common_header = "source_row,Date,Starts,Ends,Name,Host,Description"
    (tmp_path / "2-Q&A.csv").write_text(f"Project,{common_header}\nAny,2,,0930,,,,\n")
    (tmp_path / "10-Demos.csv").write_text(
        f'{common_header},Difficulty\n5,, 930,,,,"a,\nb",\n'
    )
    workbook = Workbook(spark, str(tmp_path))
    assert workbook.tab_names == ["Q&A", "Demos"]
    assert collect_sorted_rows(workbook.read_tab(1, {"Starts": "string"})) == [
        (" 930",)
    ]
    with pytest.raises(LookupError, match="no tab 2"):
        workbook.read_tab(2, {"Starts": "string"})
    with pytest.raises(LookupError, match="Presentations"):
        read_event_tabs(workbook)

    (tmp_path / "3-Presentations.csv").write_text(f"{common_header}\n")
    events_df = read_event_tabs(Workbook(spark, str(tmp_path)))
    assert collect_sorted_rows(
        events_df, "tab", "starts", "description", "difficulty", "project"
    ) == [
        ("Demos", " 930", "a,\nb", "", None),
        ("Q&A", "0930", "", None, "Any"),
    ]


def test_yaml_values_are_read_without_type_coercion(spark, tmp_path):
    (tmp_path / "blank.yaml").write_text("# nothing yet\n")
    (tmp_path / "evening.yaml").write_text(
        "- {Name: no, Starts: 0730, Ends: '', Room: [1]}\n- {Name: 'null', Starts: 1.50, Ends: }\n"
    )
    agenda_df = to_agenda_rows(read_recurring_agendas(spark, str(tmp_path)))
    assert agenda_df.dtypes == list(SCHEMAS["agenda_rows"].items())
    assert collect_sorted_rows(
        agenda_df, "tab", "source_row", "name", "starts", "ends"
    ) == [
        ("Recurring", 1, "no", "0730", ""),
        ("Recurring", 2, "null", "1.50", None),
    ]


@pytest.mark.parametrize(
    "text, complaint",
    [("- {Name: a, Starts: b}", "item 1 .* lacks Ends"), ("a: b", "not a list")],
)
def test_invalid_yaml_raises(spark, tmp_path, text, complaint):
    (tmp_path / "evening.yaml").write_text(text)
    with pytest.raises(SPARK_ERRORS, match=complaint):
        read_recurring_agendas(spark, str(tmp_path)).collect()


def test_chat_export_allows_missing_and_unknown_fields(spark, tmp_path):
    messages = [
        {
            "channel_id": "C",
            "ts": "1705312345.000200",
            "reactions": [],
            "edited": {"by": "U1"},
        },
        {
            "channel_id": "C",
            "ts": "1705312346.000000",
            "thread_ts": "1705312345.000200",
        },
    ]
    (tmp_path / "page.json").write_text("\n".join(map(json.dumps, messages)))
    parent_ts = datetime(2024, 1, 15, 9, 52, 25, 200)
    assert collect_sorted_rows(
        read_chat_export(spark, str(tmp_path)), "ts", "thread_ts", "reactions"
    ) == [
        (parent_ts, None, []),
        (datetime(2024, 1, 15, 9, 52, 26), parent_ts, None),
    ]


@pytest.mark.parametrize(
    "line", ['{"channel_id": "C"}', '{"channel_id": "C", "ts": "1']
)
def test_invalid_chat_export_raises(spark, tmp_path, line):
    (tmp_path / "page.json").write_text(line)
    with pytest.raises(SPARK_ERRORS):
        read_chat_export(spark, str(tmp_path)).collect()
