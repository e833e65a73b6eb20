"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.session import ensure_checkpoint_dir


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node, component``: for every node on an edge (``a``, ``b``), the smallest node it is connected to.

    Each round points every node's larger neighbours, then its smaller ones, at its least neighbour. Chains
    shrink by at least half per round, no round holds more edges than the first, and all neighbours of
    a node are summed up before the shuffle, so a node with many edges is no burden. Edges with a null end or two
    equal ends link nothing, and their nodes are left out unless another edge has them.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        pairs = small.select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
