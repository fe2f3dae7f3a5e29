"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.plans.storage import checkpoint_root


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (node, other) with the least neighbour of ``node`` beside them, never above ``node``."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node").withColumn("least", F.least("least", "node"))


def connected_components(edges: DataFrame, spark: SparkSession) -> DataFrame:
    """(node, component) for every node of an edge, the component being its smallest node.

    ``edges`` holds pairs (src, dst) of any orderable type; loops, repeats and
    NULL ends are ignored.  Every round first ties the larger neighbours of a
    node to its least neighbour, then ties the smaller ones together, so paths
    shrink by a constant factor and a chain of n nodes takes a number of rounds
    that grows with log(n).  The loop ends only when a round changes nothing:
    then every node points at the smallest node of its component.

    Each step is a minimum per node and a join back on it, both of which spread
    a hub's edges over tasks.  Lineage is cut by a reliable checkpoint per round;
    only a count and a checksum of the edges reach the driver.
    """
    checkpoint_root(spark)
    down = (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
            .distinct().checkpoint())
    seen = None
    while True:
        both = down.unionByName(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_least_neighbour(both).where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _least_neighbour(large)
        down = (small.select(F.col("other").alias("node"), F.col("least").alias("other"))
                .unionByName(small.select("node", F.col("least").alias("other")))
                .where(F.col("node") != F.col("other")).distinct().checkpoint())
        state = down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen:
            break
        seen = state
    roots = down.select(F.col("other").alias("node")).distinct()
    return (down.select("node", F.col("other").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
