"""Find pairs of people who shared a room, without generating every pair in large rooms.

A regular room holds only a few people, so enumerating its pairs costs a few rows per seat. Rooms
larger than ``crowd_size``, such as a plenary or a mistyped room number, are never expanded into
all pairs. They are only checked for candidate pairs: people who also shared a regular room, or who
shared two large rooms. The results are exact regardless of the thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.skew import find_hot_keys
from cohortflow.plans.attendance.presence import filter_lines_with_email
from cohortflow.storage import materialize

PAIR_KEYS = ["email_a", "email_b"]
ROOM_KEYS = ["session_date", "breakout_room"]

_MEETING_COLUMNS = (
    "a.email AS email_a",
    "b.email AS email_b",
    "session_date",
    "a.came AND b.came AS met",
)


class SeatingHistory:
    """Past room assignments: one seat per person, session and room, with ``came`` for attendance.

    Args:
        crowd_size: Maximum number of people in a regular room.
        most_crowds: Maximum number of large rooms per person in excess of one per session. An
            email above this limit is treated as a shared address, and its meetings are enumerated
            directly. Everyone else's large-room count is therefore bounded by the number of
            sessions plus this limit, however many plenaries they attend.

    Attributes:
        crowded_seats: Large-room seats whose meetings are not enumerated, or ``None`` if there are
            no large rooms.
    """

    def __init__(
        self, checklists: DataFrame, crowd_size: int = 32, most_crowds: int = 500
    ):
        seats = materialize(
            filter_lines_with_email(checklists)
            .filter("breakout_room IS NOT NULL")
            .groupBy(*ROOM_KEYS, "email")
            .agg(F.expr("bool_or(is_here IS TRUE) AS came")),
            "seats",
        )
        large_rooms = find_hot_keys(seats, ROOM_KEYS, crowd_size)
        if large_rooms.isEmpty():
            self._listed = _meetings_within_rooms(seats)
            self.crowded_seats = None
            return
        large_room_seats = materialize(
            seats.join(large_rooms, ROOM_KEYS, "left_semi"), "crowded-seats"
        )
        excess_rooms = large_room_seats.groupBy("email").agg(
            F.expr("count(*) - count(DISTINCT session_date) AS rooms")
        )
        shared_emails = materialize(
            excess_rooms.filter(F.col("rooms") > most_crowds), "shared-addresses"
        )
        self.crowded_seats = large_room_seats.join(shared_emails, "email", "left_anti")
        self._listed = _meetings_within_rooms(
            seats.join(large_rooms, ROOM_KEYS, "left_anti")
        ).union(
            _meetings_for_subset(
                large_room_seats.join(shared_emails, "email", "left_semi"),
                large_room_seats,
            )
        )

    def acquaintances(self) -> DataFrame:
        """Return totals for every pair with a meeting outside ``crowded_seats``."""
        return self._totals(self._listed)

    def repeated_pairs(self) -> DataFrame:
        """Return totals for every pair that shared a room in at least two sessions."""
        candidates = self._listed.select(*PAIR_KEYS)
        if self.crowded_seats is not None:
            candidates = candidates.union(find_repeat_pairs(self.crowded_seats))
        return self._totals(candidates).filter("evenings_shared >= 2")

    def evenings_shared_by(self, pairs: DataFrame) -> DataFrame:
        """Return totals for the given ``pairs``, omitting those that never shared a room."""
        pairs = pairs.select(*PAIR_KEYS).distinct()
        return self._totals(pairs).join(pairs, PAIR_KEYS, "left_semi")

    def _totals(self, candidates: DataFrame) -> DataFrame:
        """Count shared sessions per pair. Large rooms are checked only for ``candidates``."""
        meetings = self._listed.withColumn("in_crowd", F.lit(False))
        if self.crowded_seats is not None:
            seats_a = self.crowded_seats.selectExpr(
                *ROOM_KEYS, "email AS email_a", "came AS a_came"
            )
            seats_b = self.crowded_seats.selectExpr(
                *ROOM_KEYS, "email AS email_b", "came AS b_came"
            )
            meetings = meetings.union(
                candidates.select(*PAIR_KEYS)
                .distinct()
                .join(seats_a, "email_a")
                .join(seats_b, ["email_b", *ROOM_KEYS])
                .selectExpr(*PAIR_KEYS, "session_date", "a_came AND b_came", "true")
            )
        return (
            meetings.groupBy(*PAIR_KEYS, "session_date")
            .agg(F.bool_or("met").alias("met"), F.bool_or("in_crowd").alias("in_crowd"))
            .groupBy(*PAIR_KEYS)
            .agg(
                F.count("*").alias("evenings_shared"),
                F.count_if("met").alias("evenings_met"),
                F.max("session_date").alias("last_shared"),
                F.count_if("in_crowd").alias("evenings_in_crowds"),
            )
        )


def find_repeat_pairs(seats: DataFrame) -> DataFrame:
    """Return the distinct pairs of people who shared a room in at least two sessions.

    The self-join uses two of a person's rooms as the join key, so it yields no false positives.
    """
    rooms = seats.selectExpr("email", f"struct({', '.join(ROOM_KEYS)})")
    room_pairs = (
        rooms.toDF("email", "earlier")
        .join(rooms.toDF("email", "later"), "email")
        .filter("earlier.session_date < later.session_date")
    )
    return (
        room_pairs.withColumnRenamed("email", "email_a")
        .join(room_pairs.withColumnRenamed("email", "email_b"), ["earlier", "later"])
        .filter("email_a < email_b")
        .select(*PAIR_KEYS)
        .distinct()
    )


def _meetings_within_rooms(seats: DataFrame) -> DataFrame:
    return (
        seats.groupBy(*ROOM_KEYS)
        .agg(F.expr("sort_array(collect_list(struct(email, came))) AS people"))
        .selectExpr("session_date", "people", "posexplode(people) AS (earlier, b)")
        .selectExpr("session_date", "b", "explode(slice(people, 1, earlier)) AS a")
        .selectExpr(*_MEETING_COLUMNS)
    )


def _meetings_for_subset(subset: DataFrame, seats: DataFrame) -> DataFrame:
    return (
        subset.selectExpr(*ROOM_KEYS, "struct(email, came) AS one")
        .join(seats.selectExpr(*ROOM_KEYS, "struct(email, came) AS other"), ROOM_KEYS)
        .filter("one.email <> other.email")
        .selectExpr(
            "session_date", "least(one, other) AS a", "greatest(one, other) AS b"
        )
        .selectExpr(*_MEETING_COLUMNS)
    )
