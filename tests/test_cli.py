"""Tests for the CLI and its settings. All file contents are synthetic."""

from datetime import date

import pytest

from cohortflow import Settings, Wording
from cohortflow.cli import JOBS, parse_arguments, run
from cohortflow.sinks.checklists import ChecklistArchive
from cohortflow.sinks.outbox import Outbox
from tests.support import read_page, collect_sorted_rows


def run_cli(spark, command):
    run(spark, parse_arguments(command.split()))


def test_every_job_prints_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parse_arguments([job, "--help"])
        assert job in capsys.readouterr().out


@pytest.mark.parametrize(
    "option", ["--room-size 0", "--grouping pathway", "--date soon"]
)
def test_invalid_settings_are_rejected_before_spark_starts(option):
    with pytest.raises(SystemExit, match="2"):
        parse_arguments(f"daily_session_run --data tables {option}".split())


@pytest.mark.parametrize(
    "make",
    [
        lambda: Settings(room_size=0),
        lambda: Settings(grouping="pathway"),
        lambda: Wording(agenda_intros=[]),
    ],
)
def test_invalid_settings_raise_on_construction(make):
    with pytest.raises(ValueError):
        make()


def test_cli_options_override_settings_file(tmp_path):
    file = tmp_path / "course.toml"
    file.write_text(
        'as_of = 2025-02-03\nroom_size = 6\nfirst_room = 9\n[wording]\nfooter = "Bye."'
    )
    arguments = parse_arguments(
        f"room_assignments --settings {file} --first-room 0".split()
    )
    assert arguments.settings == Settings(
        as_of=date(2025, 2, 3),
        room_size=6,
        first_room=0,
        wording=Wording(footer="Bye."),
    )


def test_daily_run_from_snapshots_and_workbook_then_rollover(
    spark, sample, tmp_path, capsys
):
    header = "source_row,Date,Starts,Ends,Name,Host,Description"
    (tmp_path / "1-Demos.csv").write_text(f"{header},Difficulty\n")
    (tmp_path / "2-Presentations.csv").write_text(
        f"{header}\n2,1/16/2024,1900,1930,Maps,Kit,draw"
    )
    (tmp_path / "3-Q&A.csv").write_text(f"{header},Project\n")
    (tmp_path / "evening.yaml").write_text("- {Name: Solo, Starts: 1830, Ends: 1930}")
    out = tmp_path / "out"

    run_cli(spark, f"refresh_snapshots --data {sample} --output-dir {out}")
    run_cli(
        spark,
        f"daily_session_run --data {tmp_path}/gone --fallback {out}/snapshots --date 2024-01-16"
        f" --workbook {tmp_path} --recurring {tmp_path}/evening.yaml --output-dir {out}",
    )
    assert "checklist_rows" in capsys.readouterr().out
    messages = [
        text
        for (text,) in collect_sorted_rows(
            Outbox(spark, f"{out}/outbox").read(), "text"
        )
    ]
    assert all(
        "Solo\n- 1900-1930: Maps hosted by Kit. Kit will draw" in text
        for text in messages
    )

    run_cli(spark, f"roll_over_checklist --date 2024-01-17 --output-dir {out}")
    archived = ChecklistArchive(spark, f"{out}/checklist_archive").read(
        date(2024, 1, 16)
    )
    assert archived.count() == len(messages) > 0
    assert len(read_page(out / "checklist")) == 1

    run_cli(
        spark,
        f"instructor_coverage --archive {out}/checklist_archive --save {out}/coverage",
    )
    coverage = spark.read.parquet(f"{out}/coverage")
    assert collect_sorted_rows(coverage, "session_date", "present") == [
        (date(2024, 1, 16), 0)
    ]


def test_builds_digest_from_ingested_chat_export(spark, tmp_path):
    template = '{{"channel_id": "C", "bot_id": "B_SUPPORT", "ts": "{}", "text": "{} (Maze): ?"}}\n'
    requests = {
        1705276799: "Early",
        1705276800: "Kit",
        1705276801: "Jo",
        1705363200: "Late",
    }
    export = tmp_path / "export.json"
    export.write_text("".join(template.format(*entry) for entry in requests.items()))
    run_cli(spark, f"ingest_chat --export {export} --output-dir {tmp_path}")
    run_cli(
        spark,
        f"support_digest --chat-history {tmp_path}/chat_history"
        f" --date 2024-01-16 --until 2024-01-16 --save {tmp_path}/digest",
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/digest"), "waiting") == [
        ("Jo, Kit",)
    ]


def test_missing_source_error_includes_table_name(spark):
    with pytest.raises(LookupError, match="users.*--data"):
        run_cli(spark, "recipient_status")
