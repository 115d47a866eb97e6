"""Connected components of a graph given by its links, as joins and grouped minima."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.session import cut_lineage


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable node for each of ``n`` nodes linked by index arrays ``a`` and ``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]
        if (label == before).all():
            return label


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, both long).

    The component is the smallest node reachable.  Each round hangs larger neighbours, then smaller
    ones, onto the smallest neighbour of their node, so chains shrink by a constant factor or more
    a round; a node with very many links only ever passes on one minimum.
    """
    edges = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = _hang(both, F.col("b") > F.col("a"))
        edges = cut_lineage(_hang(edges, F.lit(True)))
        now = _state(edges)
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _hang(edges: DataFrame, which) -> DataFrame:
    """Link the chosen neighbours of each node, and the node itself, to its smallest neighbour."""
    low = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = edges.where(which).join(low.hint("rebalance"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).where("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
