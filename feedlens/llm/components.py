"""Connected components of a large, sparse graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import stored


def _towards_least(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of every node, or only its larger ones, to the least node around it."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = pairs.join(least, "u")
    if only_larger:
        return joined.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (joined.select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
            .select(F.col("e.v").alias("u"), F.col("e.m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (u, v: long); root is the least node reachable.

    Each round hangs nodes on the least neighbour seen, first over larger and
    then over smaller neighbours, which needs a number of rounds logarithmic
    in the graph's size.  Every round is stored in the shared checkpoint
    folder.  Nodes without a link to another node don't appear.  Null ends
    and loops are ignored; no links give an empty result.
    """
    edges = stored(links.select("u", "v").filter("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        state = seen
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_least(both, only_larger=True).filter("u <> v").distinct()
        edges = stored(_towards_least(large, only_larger=False).filter("u <> v").distinct())
