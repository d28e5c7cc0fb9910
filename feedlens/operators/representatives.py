"""Representative posts of each cluster.

Per cluster a few members are sampled, each contributes their most engaging
usable posts, and the candidates nearest the cluster centre (by dot product,
not cosine: centres are means of unit vectors and are not renormalised) are
kept.  Every per-group choice is a ``row_number`` filter, which Spark plans
as a group limit applied on the map side before the shuffle, so a cluster or
author holding a third of all rows never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.embedding import dot

POST_FIELDS = ("post_hash", "text", "datetime", "likes_count", "recasts_count", "reply_count", "cleaned_text",
               "engagement_score")


def sample_users(assignments: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """Up to ``n`` members per cluster, uniformly without replacement.

    Members are ordered by a seeded hash of their id, so the draw depends on
    the seed only, not on partitioning.
    """
    w = Window.partitionBy("cluster").orderBy(F.xxhash64(F.lit(seed), "user_id"), "user_id")
    return (assignments.select("user_id", "cluster")
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r"))


def top_posts_per_user(posts: DataFrame, n: int = 10) -> DataFrame:
    """Each author's ``n`` posts with the highest engagement score, ranked from 1.

    Equal scores are ordered newest first, then by post id.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("engagement_score"), F.desc_nulls_last("datetime"),
                                              F.asc("post_hash"))
    return posts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def center_similarity(rows: DataFrame, assignments: DataFrame, centers: DataFrame,
                      vec_col: str = "embedding") -> DataFrame:
    """Add each row's author's cluster and the dot product of its vector with that cluster's centre.

    ``centers`` has one row per cluster (k rows, bounded by k), so it is
    broadcast.
    """
    j = rows.join(assignments.select("user_id", "cluster"), on="user_id")
    j = j.join(F.broadcast(centers.select("cluster", "center")), on="cluster")
    return j.withColumn("similarity", dot(vec_col, "center")).drop("center")


def top_posts_per_cluster(scored: DataFrame, n: int = 5) -> DataFrame:
    """Each cluster's ``n`` candidates with the highest similarity, ranked from 1."""
    w = Window.partitionBy("cluster").orderBy(F.desc("similarity"), F.desc("engagement_score"),
                                              F.asc("post_hash"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("cluster", F.col("rank").cast("int").alias("rank"), "similarity", *POST_FIELDS)


def representatives_by_cluster(reps: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per cluster of ``clusters``: its representatives as a list ordered by rank, [] when none.

    Lists hold at most n posts, so collecting them per cluster is bounded.
    """
    item = F.struct(F.col("rank").cast("int").alias("rank"), "post_hash", "text",
                    F.date_format("datetime", "yyyy-MM-dd'T'HH:mm:ss").alias("datetime"),
                    "likes_count", "recasts_count", "reply_count", "cleaned_text", "engagement_score",
                    "similarity")
    lists = reps.groupBy("cluster").agg(F.sort_array(F.collect_list(item)).alias("posts"))
    out = clusters.select("cluster").distinct().join(lists, on="cluster", how="left")
    empty = F.array().cast(lists.schema["posts"].dataType)
    return out.select(F.col("cluster").cast("int").alias("cluster"),
                      F.coalesce(F.col("posts"), empty).alias("posts"))


def cluster_engagement(assignments: DataFrame, user_vectors: DataFrame, top: DataFrame) -> DataFrame:
    """Per cluster: members, embedded posts, summed popularity and the most popular member."""
    j = (assignments.select("user_id", "cluster")
         .join(user_vectors.select("user_id", "embedded_posts"), on="user_id", how="left")
         .join(top.select("user_id", "popularity_score"), on="user_id", how="left"))
    best = F.min(F.struct((-F.coalesce(F.col("popularity_score"), F.lit(0))).alias("neg"), "user_id"))
    return j.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"),
        F.coalesce(F.sum("embedded_posts"), F.lit(0)).cast("long").alias("posts"),
        F.coalesce(F.sum("popularity_score"), F.lit(0)).cast("long").alias("popularity"),
        best["user_id"].alias("top_user"))
