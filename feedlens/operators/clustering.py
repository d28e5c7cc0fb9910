"""Clustering of author vectors: fits, the choice of k, layout and sizes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import kmeans as km
from feedlens.operators import silhouette as sil
from feedlens.operators.embedding import dot


def kmeans(vectors: DataFrame, k: int, id_col: str = "user_id", vec_col: str = "embedding",
           n_init: int = 10, seed: int = 42, max_iter: int = km.MAX_PASSES) -> tuple[DataFrame, DataFrame, km.KMeansFit]:
    """Euclidean k-means with ``n_init`` seeded restarts, keeping the cheapest.

    Returns (assignments, centers, fit): assignments has ``id_col``,
    ``cluster`` and ``dist2``; centers has ``cluster`` and ``center``.
    Clusters are numbered by their smallest member id.
    """
    points = km.prepare_points(vectors, id_col, vec_col)
    fit = km.fit_many(points, [k], n_init=n_init, seed=seed, max_iter=max_iter)[k]
    return assignments_for(vectors, fit, id_col, vec_col), km.centers_frame(vectors.sparkSession, fit), fit


def assignments_for(vectors: DataFrame, fit: km.KMeansFit, id_col: str = "user_id",
                    vec_col: str = "embedding") -> DataFrame:
    """Nearest centre of every point under ``fit``: (id_col, cluster, dist2)."""
    a = km.assign(km.prepare_points(vectors, id_col, vec_col), [fit])
    return a.select(F.col("id").alias(id_col), "cluster", "dist2")


def _assign_all(points: DataFrame, fits: Sequence[km.KMeansFit]) -> DataFrame:
    """(id, vec, labels) with one label per fit, in the order of ``fits``."""
    return km.assign_labels(points, fits)


def k_range(n_points: int, k_min: int = 5, k_max: int = 20, different: int | None = None) -> list[int]:
    """k from k_min to k_max, both included, clamped to 2 .. n_points - 1 and to the number of different points."""
    most = n_points - 1 if different is None else min(n_points - 1, different)
    return list(range(max(2, k_min), min(k_max, most) + 1))


def sweep_k(vectors: DataFrame, k_min: int = 5, k_max: int = 20, id_col: str = "user_id",
            vec_col: str = "embedding", n_init: int = 10, seed: int = 42,
            max_iter: int = km.MAX_PASSES,
            max_anchors: int | None = None) -> tuple[DataFrame, dict[int, km.KMeansFit]]:
    """Fit every k in the clamped range and score each fit by its mean Euclidean silhouette.

    With ``max_anchors`` the silhouettes are estimated from that many sampled
    points, the same for every k, so the cost grows linearly with the table.

    Returns (k_scores, fits); k_scores has k, silhouette_score, cost and
    is_best (highest score, smallest k among ties).  All fits share passes
    over the data, and the silhouettes of all k share one distance pass per
    block of anchors.
    """
    spark = vectors.sparkSession
    points = km.prepare_points(vectors, id_col, vec_col).persist()
    n = points.count()
    ks = k_range(n, k_min, k_max, points.select("vec").distinct().limit(k_max).count())
    if not ks:
        empty = spark.createDataFrame([], "k int, silhouette_score double, cost double, is_best boolean")
        return empty, {}
    fits = km.fit_many(points, ks, n_init=n_init, seed=seed, max_iter=max_iter)
    ordered = [fits[k] for k in ks]
    labelled = _assign_all(points, ordered)
    anchors = None if max_anchors is None else sil.sample_anchors(labelled, max_anchors, seed)
    scored = sil.silhouette_score(labelled, len(ks), anchors).collect()
    by_idx = {r["labelling"]: r["silhouette_score"] for r in scored}
    rows = [(k, by_idx.get(i), float(fits[k].cost)) for i, k in enumerate(ks)]
    best = best_k_of({k: s for k, s, _ in rows})
    table = spark.createDataFrame([(k, s, c, k == best) for k, s, c in rows],
                                  "k int, silhouette_score double, cost double, is_best boolean")
    return table, fits


def best_k_of(scores: dict[int, float | None]) -> int | None:
    """The k with the highest score; the smallest k wins a tie."""
    valid = [(s, k) for k, s in scores.items() if s is not None]
    if not valid:
        return None
    top = max(s for s, _ in valid)
    return min(k for s, k in valid if s == top)


def best_k(k_scores: DataFrame) -> int | None:
    """best_k_of over a k_scores table (one row per k, so small)."""
    return best_k_of({r["k"]: r["silhouette_score"] for r in k_scores.select("k", "silhouette_score").collect()})


def layout_pca(vectors: DataFrame, id_col: str = "user_id", vec_col: str = "embedding") -> DataFrame:
    """Two plotting coordinates per point: projections on the top two principal axes.

    The covariance is computed by MLlib's PCA, distributed; the driver only
    holds the width x 2 axes.  Vectors are centred on their mean, and each
    axis is signed so its element of largest magnitude is positive, so the
    layout is deterministic.  This is a linear stand-in for a t-SNE layout:
    it keeps global structure, not local neighbourhoods.
    """
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector

    pts = vectors.where(F.col(vec_col).isNotNull()).withColumn(
        "_v", F.transform(vec_col, lambda v: v.cast("double")))
    feats = pts.select(array_to_vector("_v").alias("features"))
    model = PCA(k=2, inputCol="features", outputCol="pcs").fit(feats)
    pc = model.pc.toArray()
    axes = []
    for j in range(2):
        v = pc[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        axes.append([float(t) for t in v])
    width = len(axes[0])
    mean_row = pts.agg(*[F.avg(F.col("_v")[i]).alias(f"m{i}") for i in range(width)]).first()
    mean = [float(mean_row[f"m{i}"]) for i in range(width)]
    centred = F.zip_with("_v", F.array(*[F.lit(m) for m in mean]), lambda a, b: a - b)
    out = pts.withColumn("_c", centred)
    return out.select(*[c for c in vectors.columns if c != vec_col],
                      dot("_c", F.array(*[F.lit(t) for t in axes[0]])).alias("x"),
                      dot("_c", F.array(*[F.lit(t) for t in axes[1]])).alias("y"))


def cluster_sizes(assignments: DataFrame, label_col: str = "cluster") -> DataFrame:
    """Members per cluster (null forms one row), in cluster order."""
    return (assignments.groupBy(label_col).agg(F.count(F.lit(1)).alias("members"))
            .orderBy(F.asc_nulls_first(label_col)))


def attach_counts(assignments: DataFrame, vectors: DataFrame, id_col: str = "user_id",
                  count_col: str = "embedded_posts") -> DataFrame:
    """Add each point's count (0 when unknown), joined by id, never by position."""
    counts = vectors.select(id_col, count_col)
    j = assignments.join(counts, on=id_col, how="left")
    return j.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long"))


def place_all(vectors: DataFrame, fitted: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """Cluster the ``fitted`` users, then put every user of ``vectors`` into the nearest of those clusters.

    Returns (user_id, cluster, distance, fitted); the centres stay as fitted.
    """
    points = km.prepare_points(fitted, "user_id", "embedding")
    fit = km.fit_many(points, [k], seed=seed)[k]
    ids = fitted.select("user_id", F.lit(True).alias("fitted"))
    return assignments_for(vectors, fit).join(ids, on="user_id", how="left").select(
        "user_id", "cluster", F.sqrt("dist2").alias("distance"), F.coalesce("fitted", F.lit(False)).alias("fitted"))
