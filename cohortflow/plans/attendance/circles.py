"""Study circles: connected components of partners, people who met in at least two sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.components import connected_components
from cohortflow.plans.attendance.meetings import (
    ROOM_KEYS,
    SeatingHistory,
    find_repeat_pairs,
)
from cohortflow.plans.attendance.presence import filter_lines_with_email
from cohortflow.storage import materialize


def find_circles(checklists: DataFrame, **thresholds: int) -> DataFrame:
    """Return each person's ``circle``, ``circle_size`` and number of ``partners``.

    A circle's ID is its smallest email. ``thresholds`` are passed to :class:`SeatingHistory`.
    """
    history = SeatingHistory(checklists.filter("is_here"), **thresholds)
    edges = materialize(
        history.acquaintances()
        .filter("evenings_shared >= 2 AND evenings_in_crowds < 2")
        .selectExpr("email_a AS a", "email_b AS b"),
        "partners",
    )
    partner_counts = edges.selectExpr("explode(array(a, b)) AS email", "1L AS partners")
    if history.crowded_seats is not None:
        large_room_edges, large_room_counts = _find_large_room_partners(
            history.crowded_seats
        )
        edges = edges.union(large_room_edges)
        partner_counts = partner_counts.union(large_room_counts)

    people = (
        partner_counts.union(
            filter_lines_with_email(checklists).selectExpr("email", "0L")
        )
        .groupBy("email")
        .agg(F.sum("partners").alias("partners"))
    )
    circles = connected_components(edges).withColumnRenamed("vertex", "email")
    return people.join(circles, "email", "left").selectExpr(
        "email",
        "coalesce(component, email) AS circle",
        "coalesce(component_size, 1) AS circle_size",
        "partners",
    )


def _find_large_room_partners(
    large_room_seats: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return edges and partner counts for people who shared large rooms in at least two sessions.

    People with identical sets of large rooms are grouped: they are all partners and have the same
    partners outside the group. Each member is linked to the group's representative (``head``), and
    pairs are generated only between representatives.
    """
    repeat_attendees = materialize(
        large_room_seats.groupBy("email")
        .agg(F.sort_array(F.collect_list(F.struct(*ROOM_KEYS))).alias("rooms"))
        .filter("array_min(rooms.session_date) < array_max(rooms.session_date)"),
        "regulars",
    )
    groups = materialize(
        repeat_attendees.groupBy("rooms").agg(
            F.min("email").alias("head"), F.count("*").alias("people")
        ),
        "parties",
    )
    representative_pairs = materialize(
        find_repeat_pairs(groups.selectExpr("head AS email", "inline(rooms)")), "heads"
    )
    partners_per_group = (
        representative_pairs.selectExpr(
            "stack(2, email_a, email_b, email_b, email_a) AS (head, other)"
        )
        .join(groups.selectExpr("head AS other", "people"), "other")
        .select("head", "people")
        .union(groups.selectExpr("head", "people - 1"))
        .groupBy("head")
        .agg(F.sum("people").alias("partners"))
    )
    members = repeat_attendees.join(groups, "rooms").select("email", "head")
    counts = members.join(materialize(partners_per_group, "party-partners"), "head")
    return representative_pairs.union(members).toDF("a", "b"), counts.select(
        "email", "partners"
    )
