"""Connected components of a graph given as links, without gathering any component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.tables import keep


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``size`` nodes reaches over the links ``a``-``b``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all linked nodes.

    ``links`` has ``a`` and ``b``.  Large stars and small stars take turns: every node
    links its larger neighbours, then its smaller ones, to the smallest it knows,
    until each component is a star around its smallest node.  Rounds grow with the
    logarithm of the longest path.  Every round is stored in the shared folder.
    """
    def linked_to_smallest(edges: DataFrame) -> DataFrame:
        """Edges ``a`` to ``b``, with the smallest ``b`` of each ``a``."""
        return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")

    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = keep(edges.distinct(), "component-links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (linked_to_smallest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        stars = keep(large, "component-stars", (edges,))
        near = linked_to_smallest(stars)
        small = near.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            near.select("a", F.col("low").alias("b")))
        edges = keep(small.distinct(), "component-links", (stars,))
