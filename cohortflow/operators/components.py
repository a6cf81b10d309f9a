"""Connected components by iterative graph contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020):
each vertex is mapped to a leader, a connected vertex with a lower random priority, and the edges
between distinct leaders form the next, much smaller, graph. The number of iterations is
logarithmic in the size of the graph, regardless of its diameter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.skew import salted_join
from cohortflow.storage import materialize


def connected_components(edges: DataFrame, edges_per_merge: int = 500_000) -> DataFrame:
    """Label each ``vertex`` of the undirected edges ``(a, b)`` with its ``component`` and size.

    A component's ID is its smallest vertex. Self-loops are ignored, so a vertex with no other edge
    is omitted. ``edges_per_merge`` bounds memory use per task and does not affect the result.
    """
    edges = materialize(edges.select("a", "b").filter("a <> b"), "edges")
    mappings = []
    while not edges.isEmpty():
        mappings.append(
            materialize(
                _choose_leaders(edges, len(mappings), edges_per_merge), "leaders"
            )
        )
        edges = materialize(_contract_edges(edges, mappings[-1]), "edges")

    labels = mappings.pop() if mappings else edges.toDF("vertex", "leader")
    for mapping in reversed(mappings):
        joined = salted_join(
            mapping, labels.toDF("leader", "onward"), ["leader"], "left"
        )
        labels = materialize(
            joined.selectExpr("vertex", "coalesce(onward, leader) AS leader"), "labels"
        )

    components = labels.groupBy("leader").agg(
        F.min("vertex").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(labels, materialize(components, "components"), ["leader"]).drop(
        "leader"
    )


def local_connected_components(
    num_vertices: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Map each zero-indexed vertex to the smallest vertex in its component, in memory."""
    leader = np.arange(num_vertices)
    while len(a):
        np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_leader := leader[leader], leader):
            leader = next_leader
        is_unmerged = leader[a] != leader[b]
        a = leader[a[is_unmerged]]
        b = leader[b[is_unmerged]]
    return leader


def _choose_leaders(edges: DataFrame, seed: int, edges_per_merge: int) -> DataFrame:
    """Map each vertex to the lowest-priority vertex in any of its local components.

    Each task first merges its own edges in chunks, like a map-side combiner. A high-degree vertex
    therefore emits one row per chunk, and a path within a chunk collapses in a single step.
    """

    def merge_edges(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        endpoints = pa.chunked_array(
            table["a"].chunks + table["b"].chunks
        ).combine_chunks()
        encoded = endpoints.dictionary_encode()
        codes = encoded.indices.to_numpy()
        priority = np.empty(len(encoded.dictionary), dtype=np.int64)
        priority[codes] = np.concatenate([table["a_priority"], table["b_priority"]])

        # Reindex vertices by priority so that the smallest index in a component is its leader.
        by_priority = np.argsort(priority, kind="stable")
        a, b = np.split(np.argsort(by_priority)[codes], 2)
        leader = local_connected_components(len(priority), a, b)
        vertices = encoded.dictionary.take(by_priority)
        return pa.table(
            {"vertex": vertices, "leader": vertices.take(leader)}
        ).to_batches()

    def merge_in_chunks(batches):
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows >= edges_per_merge:
                yield from merge_edges(buffer)
                buffer, num_rows = [], 0
        if num_rows:
            yield from merge_edges(buffer)

    vertex_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.selectExpr(
            "a",
            "b",
            f"xxhash64(a, {seed}) AS a_priority",
            f"xxhash64(b, {seed}) AS b_priority",
        )
        .mapInArrow(merge_in_chunks, f"vertex {vertex_type}, leader {vertex_type}")
        .groupBy("vertex")
        .agg(F.expr(f"min_by(leader, xxhash64(leader, {seed})) AS leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return the edges between leaders, deduplicating before the join on ``b`` to reduce skew."""
    return (
        salted_join(edges, leaders.toDF("a", "a_leader"), ["a"])
        .select("a_leader", "b")
        .distinct()
        .join(leaders.toDF("b", "b_leader"), "b")
        .filter("a_leader <> b_leader")
        .selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        .distinct()
    )
