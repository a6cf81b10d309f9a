"""Check that sketch estimates are within their stated error bounds of the exact values."""

import math
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from cohortflow.plans.learning import jobs
from cohortflow.plans.learning.activity import estimate_active_users
from cohortflow.plans.learning.quizzes import time_per_quiz
from tests.support import collect_sorted_rows

LOG_TIMESTAMP_COLUMNS = {
    "quiz_scores": "landed_at",
    "project_tasks_complete": "timestamp_completed",
}


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_active_learners_within_error_bounds(spark, folder):
    users_by_day = defaultdict(list)
    for table, timestamp_col in LOG_TIMESTAMP_COLUMNS.items():
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
            if row["user_id"] is not None and row[timestamp_col]:
                users_by_day[row[timestamp_col].date()].append(row["user_id"])

    actual = collect_sorted_rows(jobs.approx_active_learners(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (day, len(ids)) for day, ids in users_by_day.items()
    )
    for day, _, *estimates in actual:
        for days, estimate in zip((1, 7, 28), estimates):
            users = {
                user
                for n in range(days)
                for user in users_by_day.get(day - timedelta(n), ())
            }
            assert estimate == pytest.approx(len(users), rel=0.05, abs=2)


def test_approx_quiz_times_within_error_bounds(spark, folder):
    durations = defaultdict(list)
    for row in pq.read_table(f"{folder}/quiz_scores.parquet").to_pylist():
        landed_at = row["landed_at"]
        submitted_at = row["submitted_at"]
        if landed_at and submitted_at and submitted_at >= landed_at:
            durations[row["quiz_id"]].append((submitted_at - landed_at).total_seconds())

    actual = collect_sorted_rows(jobs.approx_quiz_times(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (quiz, len(s)) for quiz, s in durations.items()
    )
    for quiz, count, *estimates in actual:
        seconds = sorted(durations[quiz])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert seconds[min_rank - 1] <= estimate <= seconds[max_rank - 1]


def test_sketches_stay_within_error_bounds_beyond_exact_mode(spark):
    events = spark.range(0, 300_000, numPartitions=6).selectExpr(
        "id AS user_id",
        "1L AS quiz_id",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS landed_at",
        "landed_at + make_dt_interval(0, 0, 0, id) AS submitted_at",
        "submitted_at AS time",
    )
    assert collect_sorted_rows(estimate_active_users(events))[-1][-1] == pytest.approx(
        300_000, rel=0.05
    )
    ((_, _, *seconds),) = collect_sorted_rows(time_per_quiz(events))
    assert seconds == pytest.approx([150_000, 270_000, 297_000], abs=0.005 * 300_000)
