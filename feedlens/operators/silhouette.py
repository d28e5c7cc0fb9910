"""Silhouette scores with plain Euclidean distance.

For a point i in cluster A: a = mean distance to the other members of A,
b = the smallest mean distance to the members of another cluster, and
s = (b - a) / max(a, b), with s = 0 for a singleton cluster or a = b = 0.

Anchors (the points whose s is computed) and points are dealt into a few
blocks, more only where their size would pass a bound, and each task takes one
block of either.  It sums the distances from every anchor to every cluster, for
several labellings at once (one per candidate k).  Where every point is an
anchor, the task sums them for both of its blocks, so each distance is computed
once.  A ``groupBy`` reduces the partial sums.  With every point as an anchor the score is exact
(the work is quadratic by nature); with a sample of anchors it is an
estimate whose cost grows linearly with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.kmeans import sq_dist
from feedlens.session import ship_code

# Most rows in a block, which bounds the memory of a task.
DEFAULT_BLOCK = 65536
# Blocks of a table that needs no more of them, and the rows worth a block of their own.
BLOCKS = 12
LEAST_IN_BLOCK = 512
# Points of either side whose distances are held at once; they fit a processor's cache.
TILE = 256


def labelled_points(df: DataFrame, id_col: str, vec_col: str, label_col: str) -> DataFrame:
    """(id, vec array<double>, labels array<int>) from a table with one label column."""
    return (df.where(F.col(id_col).isNotNull() & F.col(vec_col).isNotNull() & F.col(label_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(vec_col, lambda v: v.cast("double")).alias("vec"),
                    F.array(F.col(label_col).cast("int")).alias("labels")))


def _blocks(rows: int, block_size: int) -> int:
    """Blocks to deal so many rows into: few, so each row is copied a few times only, unless more are needed to bound their size."""
    return max(min(BLOCKS, math.ceil(rows / LEAST_IN_BLOCK)), math.ceil(rows / block_size))


def _distance_sums(points: DataFrame, anchors: DataFrame | None, n_points: int, n_anchors: int, block_size: int) -> DataFrame:
    """Distance sums and counts per (labelling, anchor, cluster); all points are anchors when ``anchors`` is None."""
    every = anchors is None

    def dealt(df: DataFrame, blocks: int, others: int, before: int = 0, others_before: int = 0) -> DataFrame:
        # Every row goes to its own block, once for each block that it is compared with.
        other = F.explode(F.sequence(F.lit(others_before), F.lit(others_before + others - 1)))
        return (df.select("id", "vec", "labels", (F.pmod(F.xxhash64("id"), F.lit(blocks)) + before).cast("int").alias("block"), other.alias("other"))
                .select("id", "vec", "labels", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))

    def sums(ids: np.ndarray, labels: np.ndarray, dsum: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        for li, total in enumerate(dsum):
            uniq, n = np.unique(labels[:, li], return_counts=True)
            yield pd.DataFrame({"labelling": li, "anchor": np.repeat(ids, len(uniq)), "cluster": np.tile(uniq, len(ids)),
                                "dsum": total.ravel(), "n": np.tile(n, len(ids))})

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        block, first, second = rows["block"].to_numpy(), rows["first"].iat[0], rows["second"].iat[0]
        ids, vecs, labels = rows["id"].to_numpy(), np.stack(rows["vec"].to_numpy()), np.stack(rows["labels"].to_numpy())
        a, p = np.flatnonzero(block == first), np.flatnonzero(block == second)
        if not len(a) or not len(p):
            return pd.DataFrame({"labelling": [], "anchor": [], "cluster": [], "dsum": [], "n": []})
        # A column for each cluster of each labelling: distances are summed by one matrix product.
        members = {side: [(labels[rows_, li][:, None] == np.unique(labels[rows_, li])).astype(np.float64) for li in range(labels.shape[1])]
                   for side, rows_ in (("a", a), ("p", p))}
        widths = {side: np.cumsum([m.shape[1] for m in ms])[:-1] for side, ms in members.items()}
        of_a, of_p = np.hstack(members["a"]), np.hstack(members["p"])
        to_p, to_a = np.zeros((len(a), of_p.shape[1])), np.zeros((len(p), of_a.shape[1]))
        both = every and first != second
        for i in range(0, len(a), TILE):
            for j in range(0, len(p), TILE):
                dist = sq_dist(vecs[a[i:i + TILE]], vecs[p[j:j + TILE]])
                np.sqrt(dist, out=dist)
                to_p[i:i + TILE] += dist @ of_p[j:j + TILE]
                if both:
                    to_a[j:j + TILE] += dist.T @ of_a[i:i + TILE]
        parts = [*sums(ids[a], labels[p], np.split(to_p, widths["p"], axis=1))]
        if both:
            parts += sums(ids[p], labels[a], np.split(to_a, widths["a"], axis=1))
        return pd.concat(parts, ignore_index=True)

    blocks = _blocks(n_points, block_size)
    if every:
        pairs, rows = blocks * (blocks + 1) // 2, dealt(points, blocks, blocks)
    else:
        own = math.ceil(n_anchors / block_size)
        pairs, rows = own * blocks, dealt(anchors, own, blocks, 0, own).union(dealt(points, blocks, own, own, 0))
    # The work of a pair of blocks is far larger than its rows, so small partitions must not be merged.
    out = rows.repartition(pairs, "first", "second").groupBy("first", "second").applyInPandas(
        summed, "labelling int, anchor long, cluster int, dsum double, n long")
    return out.groupBy("labelling", "anchor", "cluster").agg(F.sum("dsum").alias("dsum"), F.sum("n").alias("n"))


def silhouette_values(points: DataFrame, anchors: DataFrame | None = None,
                      block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per anchor and labelling: (labelling, id, label, a, b, s).

    ``points`` has (id, vec, labels array<int>); ``anchors`` is a subset of its
    rows, all of them when None.  b and s are null when a labelling has a
    single cluster.
    """
    spark = points.sparkSession
    ship_code(spark)
    points = points.persist()
    n_points = points.count()
    n_anchors = n_points if anchors is None else anchors.count()
    if not n_anchors:
        return spark.createDataFrame([], "labelling int, id long, label int, a double, b double, s double")
    sums = _distance_sums(points, anchors, n_points, n_anchors, block_size)
    own = (points if anchors is None else anchors).select(F.col("id").alias("anchor"),
                                                            F.posexplode("labels").alias("labelling", "own"))
    j = sums.join(own, on=["anchor", "labelling"])
    is_own = F.col("cluster") == F.col("own")
    per = j.groupBy("labelling", "anchor", "own").agg(
        F.sum(F.when(is_own, F.col("dsum"))).alias("own_sum"),
        F.sum(F.when(is_own, F.col("n"))).alias("own_n"),
        F.min(F.when(~is_own, F.col("dsum") / F.col("n"))).alias("b"))
    a = F.when(F.col("own_n") > 1, F.col("own_sum") / (F.col("own_n") - 1)).otherwise(F.lit(0.0))
    per = per.withColumn("a", a)
    s = (F.when(F.col("b").isNull(), F.lit(None).cast("double"))
         .when(F.col("own_n") <= 1, F.lit(0.0))
         .when((F.col("a") == 0) & (F.col("b") == 0), F.lit(0.0))
         .otherwise((F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b"))))
    return per.select("labelling", F.col("anchor").alias("id"), F.col("own").alias("label"), "a", "b",
                      s.alias("s"))


def mean_silhouette(values: DataFrame) -> DataFrame:
    """Mean s per labelling, with the number of anchors; null where s is undefined."""
    return values.groupBy("labelling").agg(
        F.when(F.count("s") == F.count(F.lit(1)), F.avg("s")).alias("silhouette_score"),
        F.count(F.lit(1)).alias("anchors"))


def sample_anchors(points: DataFrame, max_anchors: int, seed: int = 42) -> DataFrame:
    """A uniform sample without replacement of ``max_anchors`` points (all when fewer).

    Points are ordered by a seeded hash of their id and the first
    ``max_anchors`` kept: a bounded top-k, independent of partitioning.
    """
    return points.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(max_anchors)


def silhouette_score(points: DataFrame, labellings: int = 1, anchors: DataFrame | None = None) -> DataFrame:
    """One row per labelling: mean silhouette, points and clusters.

    The mean is exact, or estimated from ``anchors`` when given.  It is null
    unless 2 <= clusters <= points - 1, so also for an empty table.
    """
    vals = silhouette_values(points, anchors)
    means = mean_silhouette(vals)
    counts = (points.select(F.posexplode("labels").alias("labelling", "label"))
              .groupBy("labelling").agg(F.count(F.lit(1)).alias("points"),
                                        F.count_distinct("label").alias("clusters")))
    every = points.sparkSession.range(labellings).select(F.col("id").cast("int").alias("labelling"))
    j = (every.join(counts, on="labelling", how="left").join(means, on="labelling", how="left")
         .fillna(0, ["points", "clusters"]))
    ok = (F.col("clusters") >= 2) & (F.col("clusters") <= F.col("points") - 1)
    return j.select("labelling", F.when(ok, F.col("silhouette_score")).alias("silhouette_score"),
                    "points", "clusters")
