"""Brute-force reference implementations of algorithms that are hard to express in SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import pandas as pd


def find_connected_components(edges: Iterable[tuple]) -> dict[object, set]:
    """Map each vertex to the set of vertices in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def compute_pagerank(weights: Counter, iterations: int) -> dict[str, float]:
    vertices = {vertex for edge in weights for vertex in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {vertex: 1 / len(vertices) for vertex in vertices}
    for _ in range(iterations):
        dangling_mass = sum(
            score for vertex, score in scores.items() if not out_weights[vertex]
        )
        contributions = {vertex: dangling_mass / len(vertices) for vertex in vertices}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            vertex: 0.15 / len(vertices) + 0.85 * contributions[vertex]
            for vertex in vertices
        }
    return scores


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the probability that a positive example outscores a negative one. Ties count half."""
    positive = scores[labels].to_numpy()[:, None]
    negative = scores[~labels].to_numpy()
    return ((positive > negative) + (positive == negative) / 2).mean()
