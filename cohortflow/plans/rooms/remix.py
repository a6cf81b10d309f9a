"""Swap students between neighbouring rooms to reduce repeat pairings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import email_key
from cohortflow.plans.attendance.meetings import SeatingHistory
from cohortflow.storage import materialize


def remix_rooms(
    seats: DataFrame, history: SeatingHistory, band_rooms: int = 3
) -> DataFrame:
    """Reassign students within bands of ``band_rooms`` consecutive rooms in their group.

    Room numbers and sizes are preserved, and students stay in their band so that roommates have
    similar progress. Returns the new ``room`` and ``seat``, the progress-based ``usual_room``, and
    the total past sessions shared with roommates in the original room (``usual_repeats``) and the
    new room (``repeats``). A band's total repeat count never increases.

    Band size is bounded, so each band is collected into one small row and optimized independently.
    """
    if band_rooms < 1:
        raise ValueError(f"a band needs at least 1 room, not {band_rooms}")
    student = F.struct("room", "seat", "user_id", email_key("email").alias("email"))
    bands = materialize(
        seats.groupBy(
            "group_name", F.expr(f"room - (room_in_group - 1) % {band_rooms} AS band")
        ).agg(F.sort_array(F.collect_list(student)).alias("students")),
        "bands",
    )
    candidate_pairs = (
        bands.selectExpr("band", "students", "posexplode(students.email) AS (i, one)")
        .selectExpr(
            "band", "i", "one", "posexplode(slice(students.email, 1, i)) AS (j, other)"
        )
        .where("one <> other")
        .selectExpr(
            "band",
            "i",
            "j",
            "least(one, other) AS email_a",
            "greatest(one, other) AS email_b",
        )
    )
    pair_counts = materialize(
        history.evenings_shared_by(candidate_pairs), "shared-evenings"
    )
    past_pairs_by_band = (
        candidate_pairs.join(pair_counts, ["email_a", "email_b"])
        .groupBy("band")
        .agg(F.expr("collect_list(struct(i, j, evenings_shared)) AS pairs"))
    )

    def build_repeats_expr(rooms_col: str) -> str:
        is_roommate = (
            f"me IN (pair.i, pair.j) AND {rooms_col}[pair.i] = {rooms_col}[pair.j]"
        )
        merge_expr = (
            f"(total, pair) -> total + IF({is_roommate}, pair.evenings_shared, 0)"
        )
        return f"aggregate(pairs, 0L, {merge_expr})"

    return (
        bands.join(past_pairs_by_band, "band", "left")
        .selectExpr(
            "group_name",
            "students.user_id AS user_ids",
            "students.room AS usual_rooms",
            "coalesce(pairs, array()) AS pairs",
        )
        .withColumn(
            "rooms",
            _apply_greedy_swaps(
                "usual_rooms", "pairs.i", "pairs.j", "pairs.evenings_shared"
            ),
        )
        .selectExpr("*", "posexplode(user_ids) AS (me, user_id)")
        .selectExpr(
            "user_id",
            "group_name",
            "rooms[me] AS room",
            "size(filter(slice(rooms, 1, me + 1), other -> other = rooms[me])) AS seat",
            "usual_rooms[me] AS usual_room",
            f"{build_repeats_expr('rooms')} AS repeats",
            f"{build_repeats_expr('usual_rooms')} AS usual_repeats",
        )
    )


def _apply_greedy_swaps(
    rooms_col: str, i_col: str, j_col: str, weights_col: str
) -> Column:
    """Greedily apply the best pairwise swap within each band until no swap reduces repeats."""

    def optimize_band(
        rooms: np.ndarray, i: np.ndarray, j: np.ndarray, weights: np.ndarray
    ):
        rooms = rooms.copy()
        pair_cost = np.zeros((len(rooms), len(rooms)), dtype=np.int64)
        pair_cost[i, j] = pair_cost[j, i] = weights
        while True:
            same_room = rooms[:, None] == rooms
            # room_cost[x, y]: total past sessions that x shared with the students in y's room.
            room_cost = pair_cost @ same_room
            cost_reduction = room_cost.diagonal()[:, None] - room_cost + pair_cost
            gain = np.where(same_room, 0, cost_reduction + cost_reduction.T)
            x, y = np.unravel_index(gain.argmax(), gain.shape)
            if gain[x, y] <= 0:
                return rooms
            rooms[x], rooms[y] = rooms[y], rooms[x]

    @F.pandas_udf("array<bigint>")
    def optimize_bands(*columns: pd.Series) -> pd.Series:
        return pd.Series([optimize_band(*band) for band in zip(*columns)], dtype=object)

    return optimize_bands(rooms_col, i_col, j_col, weights_col)
