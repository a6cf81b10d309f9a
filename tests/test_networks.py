"""Tests for the co-attendance and helper graphs against pure-Python reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from cohortflow.definitions import load_sql_definitions
from cohortflow.plans.attendance.circles import find_circles
from cohortflow.plans.attendance.jobs import study_circles
from cohortflow.plans.attendance.meetings import SeatingHistory
from cohortflow.plans.support.jobs import helper_rank
from cohortflow.sources.course import open_course
from tests.brute_force import find_connected_components, compute_pagerank
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def expected_circles(data_dir):
    emails = set()
    attendees_by_room = defaultdict(set)
    dates_by_pair = defaultdict(set)
    for row in pq.read_table(f"{data_dir}/filled_checklists.parquet").to_pylist():
        if "@" in (row["email"] or ""):
            email = row["email"].strip(" ").lower()
            emails.add(email)
            if row["is_here"] and row["breakout_room"] is not None:
                attendees_by_room[row["session_date"], row["breakout_room"]].add(email)
    for (day, _), attendees in attendees_by_room.items():
        for pair in combinations(sorted(attendees), 2):
            dates_by_pair[pair].add(day)
    edges = [pair for pair, days in dates_by_pair.items() if len(days) >= 2]
    circles = {email: {email} for email in emails} | find_connected_components(edges)
    degrees = Counter(email for pair in edges for email in pair)
    return sorted(
        (email, min(c), len(c), degrees[email]) for email, c in circles.items()
    )


@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_study_circles(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    assert collect_sorted_rows(study_circles(spark, data_dir)) == expected_circles(
        data_dir
    )


@pytest.mark.parametrize(
    "thresholds",
    [
        {"crowd_size": 0},
        {"crowd_size": 4},
        {"crowd_size": 4, "most_crowds": 5},
        {"crowd_size": 4, "most_crowds": 0},
        {"crowd_size": 1000},
    ],
)
def test_results_are_independent_of_large_room_thresholds(
    scattered, awkward, thresholds
):
    checklists_df = open_course(scattered, awkward).table("filled_checklists")
    assert collect_sorted_rows(
        find_circles(checklists_df, **thresholds)
    ) == expected_circles(awkward)
    pairs_df = (
        SeatingHistory(checklists_df, **thresholds)
        .repeated_pairs()
        .drop("evenings_in_crowds")
    )
    assert_same_rows(
        pairs_df.toArrow(), run_sql(load_sql_definitions()["repeat_roommates"], awkward)
    )


def test_large_room_in_two_sessions_avoids_pair_explosion(spark):
    """Enumerating the room's five billion pairs would not finish within a test run."""
    checklists_df = spark.range(100_000).selectExpr(
        "concat(id, '@x') AS email",
        "explode(array(DATE '2024-01-01', DATE '2024-01-02')) AS session_date",
        "1L AS breakout_room",
        "true AS is_here",
    )
    assert collect_sorted_rows(
        find_circles(checklists_df).drop("email").distinct()
    ) == [("0@x", 100_000, 99_999)]


def test_many_large_rooms_with_same_attendees_avoid_pair_explosion(spark):
    """Enumerating the attendee pairs of every session would produce six billion rows."""
    checklists_df = spark.range(20_000).selectExpr(
        "concat(id, '@x') AS email",
        "explode(sequence(DATE '2024-01-01', DATE '2024-01-15')) AS session_date",
        "1L AS breakout_room",
        "true AS is_here",
    )
    circles_df = find_circles(checklists_df, most_crowds=5)
    assert collect_sorted_rows(circles_df.drop("email").distinct()) == [
        ("0@x", 20_000, 19_999)
    ]
    pair_df = spark.sql("SELECT '1@x' AS email_a, '2@x' AS email_b")
    shared_sessions_df = SeatingHistory(
        checklists_df, most_crowds=5
    ).evenings_shared_by(pair_df)
    assert collect_sorted_rows(shared_sessions_df, "evenings_shared") == [(15,)]


def test_email_in_every_large_room_avoids_room_pair_explosion(spark):
    checklists_df = spark.range(20_000).selectExpr(
        "explode(array('shared@x', concat(id DIV 2, '@x'))) AS email",
        "date_add(DATE '2024-01-01', int(id % 2)) AS session_date",
        "id AS breakout_room",
        "true AS is_here",
    )
    pairs_df = SeatingHistory(checklists_df, crowd_size=1).repeated_pairs()
    assert collect_sorted_rows(
        pairs_df.groupBy("email_b", "evenings_shared").count()
    ) == [("shared@x", 2, 10_000)]


@pytest.mark.parametrize(
    "tables, iterations", [("sample", 20), ("awkward", 4), ("empty", 2)]
)
def test_helper_rank(request, spark, tables, iterations):
    data_dir = request.getfixturevalue(tables)
    rows = pq.read_table(f"{data_dir}/chat_messages.parquet").to_pylist()
    messages = {(row["channel_id"], row["ts"]): row for row in rows}
    weights, reply_counts = Counter(), Counter()
    for (channel, _), reply in messages.items():
        edge = (
            messages.get((channel, reply["thread_ts"]), {}).get("author_id"),
            reply["author_id"],
        )
        if None not in edge and edge[0] != edge[1]:
            weights[edge] += 1
            reply_counts[edge[1]] += 1

    ranks = collect_sorted_rows(helper_rank(spark, data_dir, iterations))
    assert {author: score for author, _, score in ranks} == pytest.approx(
        compute_pagerank(weights, iterations), rel=1e-9
    )
    assert all(replies == reply_counts[author] for author, replies, _ in ranks)
