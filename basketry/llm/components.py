"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the components of ``left[i]`` and ``right[i]`` in place.

    ``labels`` holds the smallest member of each item's component, at the start
    and at the end.
    """
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := labels[labels], labels):
            labels[:] = further


def _pairs(frame: DataFrame) -> DataFrame:
    return frame.where("child <> parent").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of each node that has an edge: columns ``node`` and ``component``.

    ``edges`` has two BIGINT columns of any name, one row per undirected edge;
    null ends and loops are ignored. ``component`` is the smallest node that can
    be reached. An empty graph gives an empty table.

    Every round links each node's neighbours to its smallest neighbour, first the
    larger neighbours and then the smaller ones, until only stars are left. The
    number of edges never grows, minima are aggregated before the shuffle, and a
    node with very many edges only makes a skewed join, which Spark splits.
    """
    left, right = edges.columns
    edges = edges.dropna().select(F.greatest(left, right).alias("child"), F.least(left, right).alias("parent"))
    edges, before = materialize(_pairs(edges)), None
    while True:
        seen = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(child, parent))")).first()
        if seen == before or not seen[0]:
            break
        before = seen
        ends = edges.union(edges.select("parent", "child")).toDF("node", "other")
        lowest = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        larger = _pairs(
            ends.where("other > node").join(lowest, "node").select(F.col("other").alias("child"), F.col("low").alias("parent"))
        )
        lowest = larger.groupBy("child").agg(F.min("parent").alias("low"))
        smaller = larger.join(lowest, "child").select(
            F.explode(F.array(F.struct("child", F.col("low").alias("parent")), F.struct(F.col("parent").alias("child"), F.col("low").alias("parent")))).alias("edge")
        )
        edges = materialize(_pairs(smaller.select("edge.child", "edge.parent")))
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
        edges.select("parent", "parent").distinct()
    )
