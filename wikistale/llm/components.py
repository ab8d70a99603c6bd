"""Connected components of an edge table, by star contraction in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and itself.

    ``larger_only`` keeps the neighbours above the node (the large star);
    otherwise edges point from a node down to its smaller neighbours (the
    small star).  The minimum is a partial aggregate, so a node with very many
    neighbours sends one row per task.
    """
    if larger_only:
        pairs = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = pairs.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = (
            edges.join(lowest, "a")
            .select(F.explode(F.array(F.col("a"), F.col("b"))).alias("a"), F.col("low").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Repeated edges, loops and nulls are allowed: loops and rows with a null
    add no node of their own.  Each pass is checkpointed to the shared folder;
    passes end when the edges are stars around the smallest node of each
    component, which takes about the logarithm of the longest chain.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    seen = None
    while True:
        now = reliable_checkpoint(_to_smallest(_to_smallest(now, True), False))
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1000003)).first()
        if state == seen:
            break
        seen = state
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
