"""Connected components of a link table, distributed over hubs of any size.

Each round first ties every larger neighbour of a node to the node's smallest
neighbour, then every node's smaller neighbours to the smallest of them. The
links turn into stars around the smallest member of each component in a number
of rounds that grows with the logarithm of the path lengths.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import materialise


def _tied(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie neighbours to the smallest of the neighbourhood; links are (high, low)."""
    sides = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        sides = sides.unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = sides.groupBy("node").agg(F.min("other").alias("least")).select(
        F.col("node").alias("hub"), F.least("node", "least").alias("least"))
    moved = sides.join(least, F.col("node") == F.col("hub"))
    if both_ways:
        tied = moved.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        own = least.select(F.col("hub").alias("high"), F.col("least").alias("low"))
        tied = moved.select(F.col("other").alias("high"), F.col("least").alias("low")).unionByName(own)
    return tied.where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable member of every linked node: (node, component).

    ``links`` has columns a and b of one comparable type. Self-links, nulls and
    repeats are ignored; no links give an empty table.
    """
    current = materialise(links.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        count, total = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if (count, total) == state or not count:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        state = (count, total)
        current = materialise(_tied(_tied(current, both_ways=True), both_ways=False))


def spanning_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each of ``size`` nodes joined by left[i] - right[i]."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[left], root[right])
        for side in (root[left], root[right], left, right):
            np.minimum.at(root, side, low)
        root = root[root]
        if np.array_equal(root, before):
            return root
