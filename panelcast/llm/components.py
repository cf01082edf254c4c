"""Connected components, distributed over Spark and within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` of every node of an undirected graph that has a neighbour.

    ``component`` is the smallest node that links reach. Each round first hangs every
    node's larger neighbours on its smallest one, then its smaller neighbours, until
    every component is a star. Rounds grow with the logarithm of the longest chain.
    Edges are reliable checkpoints between rounds. Loops and null ends are ignored.
    """
    pairs = (
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("low")))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        hung = (
            both.join(least, "node")
            .where("low > node")
            .select(F.col("low").alias("node"), F.least("node", "least").alias("low"))
            .distinct()
        )
        least = hung.groupBy("node").agg(F.min("low").alias("least"))
        pairs = (
            hung.join(least, "node")
            .select(
                F.when(F.col("low") == F.col("least"), F.col("node"))
                .otherwise(F.col("low"))
                .alias("node"),
                F.col("least").alias("low"),
            )
            .distinct()
            .checkpoint()
        )
        state = pairs.agg(
            F.count("*"), F.bit_xor(F.xxhash64("node", "low")), F.bit_xor(F.hash("low", "node"))
        ).first()
        if state == before:
            roots = pairs.select(F.col("low").alias("node"), "low").distinct()
            return pairs.union(roots).withColumnRenamed("low", "component")
        before = state


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For links between keys ``a[i]`` and ``b[i]``: every node but the smallest of each
    component, and that smallest node. These pairs connect what the links connect."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[left] != root[right]
        left, right = left[open_], right[open_]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]
