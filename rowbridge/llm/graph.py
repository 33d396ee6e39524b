"""Connected components, inside one task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowbridge.session import shared_dir


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and cut its lineage.

    Spark removes the files once nothing refers to them, if the cluster sets
    ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def union(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a[i]`` and ``b[i]``; ``roots`` holds each member's smallest one."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return roots
        np.minimum.at(roots, high[apart], low[apart])
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots = up


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node reaches: ``node``, ``component``, for edges ``a``, ``b``.

    Alternates the two star operations, which keep every component connected, until
    each node points at its component's smallest one; rounds grow with the logarithm
    of the longest path.  Nodes without an edge to another node are not returned.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    links, before = stage(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())
        before = state
        # Larger neighbours of a node point at the smallest node among it and its neighbours.
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Smaller neighbours of a node, and the node itself, point at the smallest of them.
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        smaller = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stage(smaller.union(least).distinct())
