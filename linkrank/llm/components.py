"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.corpus import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Rows (u, v, m): each neighbour v of u with the smallest of u and its neighbours."""
    smallest = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return pairs.join(smallest.withColumnRenamed("u", "_u"), F.col("u") == F.col("_u")).drop("_u")


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Smallest node of the component of every linked node, from links (u, v) of longs.

    Each round hangs every node's larger neighbours below its smallest one, then does the
    same for its smaller neighbours. Both keep components whole, and long chains shrink by
    a constant factor a round, so the number of rounds grows with the logarithm of the
    component size. Joins replace per-node lists, so a hub's links may be split.
    """
    edges = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        small = _to_smallest(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
        edges = stored(small.where("u <> v").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
