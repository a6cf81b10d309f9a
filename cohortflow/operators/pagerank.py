"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.skew import ROWS_PER_TASK, fits_broadcast, salted_join
from cohortflow.session import get_shuffle_partitions
from cohortflow.storage import materialize


def weighted_pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run PageRank on ``(source, target, weight)`` edges for a fixed number of iterations.

    Returns each ``vertex`` with its ``weight_in`` and ``score``; the scores sum to 1. The score of
    a dangling vertex (one with no outgoing edges) is distributed evenly over all vertices.

    A score is the sum of incoming contributions (``received``) plus a uniform share of the
    remaining rank mass, so each iteration is one join and one aggregation and skips vertices with
    no contributions. Only scores move between iterations: if they are too large to broadcast, the
    edges are partitioned by source once. A source with more than ``edges_per_task`` edges is
    salted into ``parts`` buckets.
    """
    edges = materialize(edges, "edges")
    endpoints = "stack(2, source, 1, weight, 0L, target, 0, 0L, weight) AS (vertex, leaving, sent, got)"
    vertices = materialize(
        edges.selectExpr(endpoints)
        .groupBy("vertex")
        .agg(
            F.sum("sent").alias("weight_out"),
            F.sum("got").alias("weight_in"),
            F.expr(f"sum(leaving) DIV {edges_per_task} + 1 AS parts"),
        ),
        "vertices",
    )
    num_vertices = max(vertices.count(), 1)
    transitions = _compute_transition_weights(edges, vertices, damping)
    if not fits_broadcast(vertices):
        by_source = transitions.repartition(
            get_shuffle_partitions(edges.sparkSession), "vertex", "part"
        )
        transitions = by_source.sortWithinPartitions("vertex", "part").persist()

    def with_score(df: DataFrame, contribs: DataFrame | None) -> DataFrame:
        if contribs is None:
            return df.withColumn("score", F.lit(1 / num_vertices))
        base_score = contribs.selectExpr(
            f"(1 - coalesce(sum(received), 0)) / {num_vertices}"
        ).scalar()
        replicated = contribs.selectExpr(
            "vertex", "explode(sequence(0, parts - 1)) part", "received"
        )
        return df.join(replicated, ["vertex", "part"], "left").withColumn(
            "score", F.expr("coalesce(received, 0)") + base_score
        )

    contribs = None
    try:
        for _ in range(iterations):
            next_contribs = (
                with_score(transitions, contribs)
                .groupBy(F.expr("target AS vertex"), F.expr("target_parts AS parts"))
                .agg(F.expr("sum(score * share) AS received"))
            )
            contribs = materialize(next_contribs, "received")
    finally:
        transitions.unpersist()
    scored = with_score(vertices.selectExpr("*", "0L AS part"), contribs)
    return scored.select("vertex", "weight_in", "score")


def _compute_transition_weights(
    edges: DataFrame, vertices: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability (``share``) from its source ``vertex``."""
    sources = vertices.withColumnRenamed("vertex", "source")
    hubs = vertices.filter("parts > 1").selectExpr(
        "vertex AS target", "parts AS target_parts"
    )
    joined = salted_join(edges, sources, ["source"])
    transitions = joined.join(materialize(hubs, "hubs"), "target", "left").selectExpr(
        "source AS vertex",
        "pmod(xxhash64(target), parts) AS part",
        "target",
        "coalesce(target_parts, 1) AS target_parts",
        f"{damping}D * weight / weight_out AS share",
    )
    return materialize(transitions, "shares")
