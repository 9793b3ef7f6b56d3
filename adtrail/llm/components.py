"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.storage import stored


def connect(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining the positions ``left[i]`` and ``right[i]``.

    A label is the smallest position of its component; ``labels`` starts as
    ``arange(n)`` and may be passed on from call to call.
    """
    while True:
        a, b = labels[left], labels[right]
        differ = a != b
        if not differ.any():
            return labels
        a, b = a[differ], b[differ]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, further := labels[labels]):
            labels = further


def _stars(edges: DataFrame) -> DataFrame:
    """One round: every larger neighbour, then every smaller one, is tied to the smallest."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    large = (both.join(least, "node").where("other > node")
             .select(F.col("other").alias("node"), F.col("root").alias("other")).distinct())
    least = large.groupBy("node").agg(F.min("other").alias("root"))
    return (large.join(least, "node").select("other", "root").where("other <> root")
            .union(least.select("node", "root")).distinct().toDF("a", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges(a, b)`` but the roots, with the smallest node of its component.

    Returns ``(node, root)``.  Alternates the large-star and small-star steps of
    Kiveris et al. (2014) until each component is one star.  The steps only
    take minima, so a node with very many neighbours is never gathered.
    """
    edges = stored(edges.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == state:
            return edges.toDF("node", "root")
        state = now
        edges = stored(_stars(edges))
