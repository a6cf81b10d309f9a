"""Streams across late rows, repeats and restarts. The chat messages are made up for the tests."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortflow.cli import JOBS
from cohortflow.definitions import load_sql_definitions
from cohortflow.sinks import tables as stored_tables
from cohortflow.sinks.tables import StoredTable
from cohortflow.sources.schemas import SCHEMAS, to_ddl
from cohortflow.streaming import jobs
from cohortflow.streaming.feeds import start_foreach_batch, replay_table
from cohortflow.streaming.tables import KeyedTable, TotalsTable
from tests.runs import recorded_plans
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_course,
    make_df,
    collect_sorted_rows,
    run_sql,
    make_isolated_session,
)

LOG_TABLE_BY_JOB = {
    "stream_latest_quiz": "quiz_scores",
    "stream_furthest_task": "project_tasks_complete",
    "stream_finished_milestones": "project_tasks_complete",
    "stream_study_sessions": "quiz_scores",
    "stream_support_counts": "chat_messages",
    "stream_overdue_requests": "chat_messages",
    "stream_attendance_totals": "filled_checklists",
}


def at_minute(minutes):
    return datetime(2024, 1, 15) + timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def spark(spark):
    """Every shuffle partition has a state store of its own, which each restart has to load."""
    return make_isolated_session(spark, {"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def deliver(spark, tmp_path):
    """Put rows in a job's inbox and let the job catch up."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run(job, rows=None, source=None):
        if isinstance(rows, list):
            rows = make_arrow_table(
                to_ddl(SCHEMAS[LOG_TABLE_BY_JOB[job.__name__]]), rows
            )
        if rows is not None:
            pq.write_table(rows, inbox / f"{uuid4().hex}.parquet")
        return job(
            spark,
            source or make_course(spark),
            output_dir=str(tmp_path),
            inbox=str(inbox),
        )

    return run


@pytest.mark.parametrize("stream", LOG_TABLE_BY_JOB)
def test_a_stop_before_or_after_a_write_loses_and_doubles_nothing(
    deliver, awkward, monkeypatch, stream
):
    job = JOBS[stream]
    log = pq.read_table(f"{awkward}/{LOG_TABLE_BY_JOB[stream]}.parquet")
    half = log.num_rows // 2
    append = StoredTable.append

    def stop_before_writing(*_):
        raise InterruptedError

    def stop_after_writing(*arguments):
        append(*arguments)
        raise InterruptedError

    deliver(job, log[half:], awkward)
    for stop, rows in ((stop_before_writing, log[:half]), (stop_after_writing, None)):
        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "append", stop)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                deliver(job, rows, awkward)
    after_repeats = deliver(job, log[half // 2 :], awkward)
    assert_same_rows(
        after_repeats.toArrow(), run_sql(load_sql_definitions()[stream], awkward)
    )


@pytest.mark.parametrize("stream", LOG_TABLE_BY_JOB)
def test_a_stream_that_has_seen_no_file_has_an_empty_table(deliver, empty, stream):
    assert_same_rows(
        deliver(JOBS[stream]).toArrow(), run_sql(load_sql_definitions()[stream], empty)
    )


def test_a_mistyped_inbox_is_not_taken_for_an_empty_one(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="inbocks"):
        jobs.stream_latest_quiz(spark, make_course(spark), inbox=f"{tmp_path}/inbocks")


def test_a_table_filled_from_history_goes_on_with_its_inbox(spark, deliver, tmp_path):
    history = make_course(spark, quiz_scores=[(1, 1), (2, 1)])
    jobs.stream_latest_quiz(spark, history, str(tmp_path))
    old_file = tmp_path / "inbox" / "written-long-ago.parquet"
    pq.write_table(make_arrow_table(to_ddl(SCHEMAS["quiz_scores"]), [(2, 2)]), old_file)
    os.utime(old_file, (86_400, 86_400))
    assert collect_sorted_rows(
        deliver(jobs.stream_latest_quiz), "user_id", "quiz_id"
    ) == [(1, 1), (2, 2)]


def test_a_late_opening_joins_two_sessions(deliver):
    def sessions(*minutes):
        openings = [
            {"user_id": 1, "quiz_id": 1, "landed_at": at_minute(minute)}
            for minute in minutes
        ]
        return collect_sorted_rows(
            deliver(jobs.stream_study_sessions, openings).drop("user_id")
        )

    assert sessions(0, 60, 91) == [
        (at_minute(0), at_minute(0), 1),
        (at_minute(60), at_minute(60), 1),
        (at_minute(91), at_minute(91), 1),
    ]
    assert sessions(30, 60) == [
        (at_minute(0), at_minute(60), 3),
        (at_minute(91), at_minute(91), 1),
    ]
    assert sessions(45) == [
        (at_minute(0), at_minute(60), 4),
        (at_minute(91), at_minute(91), 1),
    ]


def test_a_request_becomes_overdue_with_the_clock_and_a_late_reply_withdraws_it(
    deliver,
):
    def overdue(minute, **message):
        messages = [{"channel_id": "C", "ts": at_minute(minute), **message}]
        return collect_sorted_rows(
            deliver(jobs.stream_overdue_requests, messages), "ts", "first_reply_at"
        )

    assert overdue(0, bot_id="B_SUPPORT") == []
    assert overdue(120) == [(at_minute(0), None)]
    assert overdue(121, thread_ts=at_minute(0)) == [(at_minute(0), at_minute(121))]
    assert overdue(5, thread_ts=at_minute(0)) == []


def test_a_milestone_is_announced_once_in_the_batch_that_completes_it(spark, deliver):
    course = make_course(
        spark, project_milestones=[(5, 9)], project_tasks=[(1, 5), (2, 5)]
    )

    def announced(*tasks):
        ticks = [(1, task) for task in tasks]
        return collect_sorted_rows(
            deliver(jobs.stream_finished_milestones, ticks, course)
        )

    assert announced(2, 2) == []
    with recorded_plans() as plans:
        assert announced(1) == announced(1, 2) == [(1, 5, 9, 2)]
    assert plans and not any(
        re.search(r"FileScan parquet \[user_id", plan) for plan in plans
    )


def test_with_an_interval_a_job_keeps_taking_files_until_it_is_stopped(spark, tmp_path):
    inbox = f"{tmp_path}/inbox"

    def land(quiz):
        make_df(spark, "quiz_scores", [(1, quiz)]).write.parquet(inbox, "append")

    land(quiz=1)
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            jobs.stream_latest_quiz, spark, "", str(tmp_path), inbox, "1 second"
        )
        while not spark.streams.active and not job.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            land(quiz=2)
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(job.result(), "quiz_id") == [(2,)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_a_replay_arrives_in_several_batches(spark, tmp_path):
    rows = make_df(spark, "projects", [(n,) for n in range(30)]).coalesce(1)
    sizes = []
    stream = replay_table(
        make_course(spark).replacing(projects=rows), "projects", f"{tmp_path}/inbox"
    )
    query = start_foreach_batch(
        stream, f"{tmp_path}/checkpoint", lambda batch, _: sizes.append(batch.count())
    )
    query.awaitTermination()
    assert sizes == [10, 10, 10]


def test_merging_stored_changes_keeps_the_table_the_same(spark, tmp_path):
    keyed = KeyedTable(
        spark, f"{tmp_path}/keyed", "id int, value int", ["id"], most_batches=2
    )
    totals = TotalsTable(
        spark, f"{tmp_path}/sums", "id int, value bigint", ["id"], most_batches=2
    )
    batches = [
        [(1, 1, False), (2, 1, False)],
        [(1, 2, True)],
        [(3, 3, False)],
        [(2, 4, False)],
    ]
    for number, rows in enumerate(batches):
        changes = make_df(spark, "id int, value int, withdrawn boolean", rows)
        keyed.upsert(changes, number)
        totals.add(changes.drop("withdrawn"), number)
    assert collect_sorted_rows(keyed.read()) == [(2, 4), (3, 3)]
    assert collect_sorted_rows(totals.read()) == [(1, 3), (2, 5), (3, 3)]
    assert len(StoredTable(spark, f"{tmp_path}/keyed").batches()) == 2
    with pytest.raises(ValueError, match="ahead"):
        keyed.upsert(changes, 0)


def test_small_batches_never_copy_or_list_a_large_table(spark, tmp_path, monkeypatch):
    def opened():
        return KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"], 8, 0)

    opened().upsert(spark.range(100_000).selectExpr("id", "xxhash64(id) AS value"), 0)
    opened().upsert(spark.sql("SELECT 0L AS id, 0L AS value, true AS withdrawn"), 1)
    of_earlier_runs = set(tmp_path.iterdir())
    table = opened()
    with monkeypatch.context() as patch:
        patch.setattr(stored_tables, "matching_paths", None)
        for number in range(2, 42):
            table.upsert(spark.sql(f"SELECT {number}L AS id, 0L AS value"), number)
            assert (
                of_earlier_runs < set(tmp_path.iterdir())
                and len(set(tmp_path.iterdir())) <= 9
            )
    assert (
        sum(pq.read_metadata(part).num_rows for part in tmp_path.glob("*/*.parquet"))
        <= 100_042
    )
    assert collect_sorted_rows(
        opened().read().selectExpr("count(*)", "count_if(value = 0)")
    ) == [(99_999, 40)]


def test_files_in_folders_below_the_inbox_count_unless_they_are_hidden(
    deliver, tmp_path
):
    for user, name in enumerate(
        ["day=1/hour=2/a.parquet", "no-suffix", "_temporary/0/b.parquet"]
    ):
        file = tmp_path / "inbox" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(to_ddl(SCHEMAS["quiz_scores"]), [(user, 1)]), file
        )
    assert collect_sorted_rows(deliver(jobs.stream_latest_quiz), "user_id") == [
        (0,),
        (1,),
    ]

    (tmp_path / "inbox" / "day=1" / "quiz_id=7").mkdir()
    with pytest.raises(ValueError, match="all columns"):
        deliver(jobs.stream_latest_quiz)


def test_a_replay_takes_in_what_a_single_file_has_gained(spark, tmp_path):
    for attempts in ([(1, 1)], [(1, 1), (2, 5)]):
        log = make_arrow_table(to_ddl(SCHEMAS["quiz_scores"]), attempts)
        pq.write_table(log, tmp_path / "quiz_scores.parquet")
        latest = jobs.stream_latest_quiz(spark, str(tmp_path), str(tmp_path))
        assert collect_sorted_rows(latest, "user_id", "quiz_id") == attempts


def test_a_table_of_many_files_is_replayed_where_it_lies(spark, tmp_path):
    table = tmp_path / "quiz_scores.parquet"
    table.mkdir()

    def users_after(**files):
        for name, user in files.items():
            pq.write_table(
                make_arrow_table(to_ddl(SCHEMAS["quiz_scores"]), [(user, 1)]),
                table / name,
            )
        return collect_sorted_rows(
            jobs.stream_latest_quiz(spark, str(tmp_path), str(tmp_path)), "user_id"
        )

    assert users_after(a=1, b=2, c=3) == [(1,), (2,), (3,)]
    assert users_after(d=4) == [(1,), (2,), (3,), (4,)]
    assert not list(tmp_path.rglob("copy-*"))
    with pytest.raises(ValueError, match="has changed"):
        users_after(a=5)


def test_an_opening_at_the_end_of_time_gets_its_session(deliver):
    end = datetime(9999, 12, 31, 23, 59, 59)
    for landed_at in (at_minute(0), end):
        opening = {"user_id": 1, "quiz_id": 1, "landed_at": landed_at}
        sessions = deliver(jobs.stream_study_sessions, [opening])
    assert sorted(sessions.toArrow()["session_end"].to_pylist()) == [at_minute(0), end]
