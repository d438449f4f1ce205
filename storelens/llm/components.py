"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storelens.runtime import ensure_spark_checkpoint_dir


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that an edge ``(u, v)`` of longs touches;
    ``root`` is the smallest node of its component.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest neighbour, then link the smaller ones likewise.
    Both keep components whole, and trees flatten in a logarithmic number of
    rounds. A node's neighbours are only ever reduced to their minimum, never
    gathered, and each round is cut off by a checkpoint that outlives executors.
    """
    ensure_spark_checkpoint_dir(edges.sparkSession)
    edges = _distinct_edges(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))).checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = _distinct_edges(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u")
        edges = _distinct_edges(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                                .unionByName(small.select("u", F.col("m").alias("v")))).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
