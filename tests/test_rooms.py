import json
from collections import defaultdict
from datetime import date
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from cohortflow import Settings
from cohortflow.plans.reports.jobs import attendance_sheet, checklist_spans
from cohortflow.plans.rooms import jobs
from tests.support import (
    make_course,
    read_page,
    collect_sorted_rows,
    make_student_tables,
)


def room_sizes(assignments_df):
    return collect_sorted_rows(assignments_df.groupBy("room", "group_name").count())


def test_room_numbers_are_consecutive_across_groups(spark):
    course = make_course(spark, **make_student_tables({"b": 7, "a": 9, "c": 1}))
    assert room_sizes(jobs.room_assignments(spark, course)) == [
        (4, "a", 4),
        (5, "a", 5),
        (6, "b", 4),
        (7, "b", 3),
        (8, "c", 1),
    ]


@pytest.mark.parametrize(
    "projects, expected",
    [
        ({"old": 2, "new": 1}, [(10, "new", 3)]),
        ({"old": 3, "new": 1}, [(10, "new", 1), (11, "old", 3)]),
        ({"old": 2}, [(10, "new", 2)]),
    ],
)
def test_small_project_is_merged_into_successor(spark, projects, expected):
    settings = Settings(
        fold_from="old", fold_into="new", fold_below=3, first_room=10, room_size=5
    )
    course = make_course(spark, **make_student_tables(projects))
    assert room_sizes(jobs.room_assignments(spark, course, settings)) == expected


def test_cohort_assignments_use_configured_aliases_and_room_size(spark):
    course = make_course(spark, **make_student_tables({"a": 2, "b": 2}))
    settings = Settings(cohort_aliases={"June 23": "Otters"}, room_size=2)
    assignments_df = jobs.room_assignments_by_cohort(spark, course, settings)
    assert room_sizes(assignments_df) == [(4, "Otters", 2), (5, "Otters", 2)]


def test_roster_group_filter_includes_merged_projects(spark):
    course = make_course(
        spark, **make_student_tables({"Harbour": 1, "Maze": 1, "Beacon": 1})
    )
    roster_df = jobs.roster_by_group(spark, course, group="Beacon")
    assert collect_sorted_rows(roster_df, "row_no", "user_id") == [(1, 2), (2, 3)]


def test_mixed_room_is_sorted_by_project_and_offsets_group_label(spark, tmp_path):
    course = make_course(spark, **make_student_tables({"Beacon": 5, "Maze": 2}))
    assert collect_sorted_rows(checklist_spans(spark, course)) == [
        (4, "Beacon", 2, 5, 0, 4, 8),
        (5, "Beacon", 6, 8, 2, 4, 8),
    ]
    attendance_sheet(spark, course, output_dir=str(tmp_path))
    header, *rows = read_page(tmp_path / "checklist")
    assert header[:2] == ["Project", "Breakout Room"] and len(header) == 12
    assert [row[6] for row in rows] == [f"Last{n}" for n in (1, 2, 3, 4, 6, 7, 5)]
    assert all(row[8:] == ["false", "false", "false", ""] for row in rows)


def test_room_records_nest_members_in_seat_order(spark, tmp_path):
    jobs.room_members(
        spark,
        make_course(spark, **make_student_tables({"a": 3})),
        output_dir=str(tmp_path),
    )
    (room,) = [
        json.loads(line)
        for part_file in tmp_path.glob("room_members/*.json")
        for line in part_file.read_text().splitlines()
    ]
    assert [member["user_id"] for member in room["members"]] == [1, 2, 3]
    assert room["members"][0] == {
        "seat": 1,
        "user_id": 1,
        "first_name": "First1",
        "last_name": "Last1",
        "preferred_name": "---",
        "slack_id": "U1",
        "email": "1@x.example",
        "lesson": "---",
        "milestone": "---",
        "task": "---",
        "project_name": "a",
    }


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    def backfill(num_students, first_day, last_day):
        course = make_course(spark, **make_student_tables({"a": num_students}))
        date_range = {
            "first_day": date(2024, 1, first_day),
            "last_day": date(2024, 1, last_day),
        }
        jobs.room_backfill(spark, course, output_dir=str(tmp_path), **date_range)

    backfill(num_students=5, first_day=1, last_day=3)
    backfill(num_students=2, first_day=2, last_day=2)
    backfill(num_students=0, first_day=3, last_day=3)
    daily_counts_df = spark.read.parquet(f"{tmp_path}/rooms").groupBy("as_of").count()
    assert collect_sorted_rows(daily_counts_df) == [
        (date(2024, 1, 1), 5),
        (date(2024, 1, 2), 2),
    ]
    with pytest.raises(ValueError, match="no day"):
        backfill(num_students=1, first_day=2, last_day=1)


def evenings_with_roommates(data_dir, seats):
    past_rooms = defaultdict(set)
    for row in pq.read_table(f"{data_dir}/filled_checklists.parquet").to_pylist():
        is_past_room = (
            row["breakout_room"] is not None and row["session_date"] < Settings().as_of
        )
        if is_past_room and "@" in (row["email"] or ""):
            room = row["session_date"], row["breakout_room"]
            past_rooms[row["email"].strip(" ").lower()].add(room)
    email_by_user = {
        user["user_id"]: (user["email"] or "").strip(" ").lower()
        for user in pq.read_table(f"{data_dir}/users.parquet").to_pylist()
    }
    users_by_room = defaultdict(list)
    for seat in seats:
        users_by_room[seat.room].append(seat.user_id)

    repeat_counts = defaultdict(int)
    for room in users_by_room.values():
        for user_id, roommate_id in permutations(room, 2):
            if email_by_user[user_id] != email_by_user[roommate_id]:
                shared_rooms = (
                    past_rooms[email_by_user[user_id]]
                    & past_rooms[email_by_user[roommate_id]]
                )
                repeat_counts[user_id] += len({day for day, _ in shared_rooms})
    return repeat_counts


@pytest.mark.parametrize(
    "tables, repeats_kept", [("sample", 0.4), ("awkward", 1), ("empty", 1)]
)
def test_fresh_room_mix_preserves_rooms_and_reduces_repeat_pairings(
    request, scattered, tables, repeats_kept
):
    data_dir = request.getfixturevalue(tables)
    baseline = jobs.room_assignments(scattered, data_dir).collect()
    mixed = jobs.fresh_room_mix(scattered, data_dir).collect()

    def get_seat_layout(seats):
        return sorted((seat.group_name, seat.room, seat.seat) for seat in seats)

    assert get_seat_layout(mixed) == get_seat_layout(baseline)
    assert {(s.user_id, s.group_name, s.usual_room) for s in mixed} == {
        (s.user_id, s.group_name, s.room) for s in baseline
    }
    assert all(abs(seat.room - seat.usual_room) <= 2 for seat in mixed)

    repeats_before, repeats_after = (
        evenings_with_roommates(data_dir, seats) for seats in (baseline, mixed)
    )
    assert all(seat.usual_repeats == repeats_before[seat.user_id] for seat in mixed)
    assert all(seat.repeats == repeats_after[seat.user_id] for seat in mixed)
    assert sum(repeats_after.values()) <= repeats_kept * sum(repeats_before.values())
