"""Merging numbered batches into stored per-key tables.

Each merge reduces one batch to partial rows per key and stores them under the
batch's id (see ``feedlens.streaming.batches``); readers add the batches up.
So a merge costs time in proportion to its batch, merging a batch twice
changes nothing, and batches may come in any order.  What is stored includes
what a later batch may still need: counts for keys whose post has not arrived
yet, and posts whose vector has not arrived yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.keys import has_text, normalize_key
from feedlens.functions.text import clean_text, is_usable
from feedlens.operators import embedding, engagement
from feedlens.streaming.batches import read_batches, write_batch


def _sum_counts(df: DataFrame) -> DataFrame:
    return (df.groupBy("key")
            .agg(*[F.sum(c).cast("long").alias(c) for c in engagement.COUNT_COLUMNS], F.max("seen").alias("seen")))


COUNTS = "key string, " + ", ".join(f"{c} long" for c in engagement.COUNT_COLUMNS) + ", seen boolean"


def merge_post_engagement(spark: SparkSession, root: str, batch_id, posts: DataFrame | None,
                          reactions: DataFrame | None) -> DataFrame:
    """Merge one batch of raw posts and reactions; return the per-post engagement table.

    The table shows keys whose post has been seen.
    """
    parts = []
    if reactions is not None:
        parts.append(engagement.reaction_contributions(reactions).withColumn("seen", F.lit(False)))
    if posts is not None:
        parts.append(engagement.reply_contributions(posts).withColumn("seen", F.lit(False)))
        zero = F.lit(0).cast("long")
        parts.append(posts.select(normalize_key("Hash").alias("key"), zero.alias("total_reactions"),
                                  zero.alias("likes_count"), zero.alias("recasts_count"),
                                  zero.alias("reply_count"), F.lit(True).alias("seen")))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    write_batch(_sum_counts(merged.where(F.col("key").isNotNull())), root, batch_id)
    return engagement_table(spark, root)


def engagement_table(spark: SparkSession, root: str) -> DataFrame:
    """The counts and score of every post that the merged batches hold."""
    s = _sum_counts(read_batches(spark, root, COUNTS))
    return s.where(F.col("seen")).select(
        F.col("key").alias("post_key"), "likes_count", "recasts_count", "reply_count", "total_reactions",
        engagement.engagement_score("likes_count", "recasts_count", "reply_count").alias("engagement_score"))


POST_ROWS = "user_id long, post_key string, rows long"
VECTORS = "post_key string, model string, embedding array<float>, created_at timestamp"
LENGTHS = "model string, len int, n long"


def merge_author_vectors(spark: SparkSession, root: str, batch_id, posts: DataFrame | None,
                         vectors: DataFrame | None, model: str = embedding.DEFAULT_MODEL) -> DataFrame:
    """Merge one batch of raw posts and stored vectors; return mean vectors per author.

    Stored are usable post rows per author and key, the distinct candidate
    vectors, and vector-length counts per model (the valid length is the most
    frequent one over everything merged).  A post row counts once both it and
    a valid vector for its key have arrived.
    """
    parts = {name: spark.createDataFrame([], schema) for name, schema in (
        ("posts", POST_ROWS), ("vectors", VECTORS), ("lengths", LENGTHS))}
    if posts is not None:
        usable = posts.where(has_text("Text") & is_usable(clean_text("Text")))
        parts["posts"] = (usable.groupBy(F.col("Fid").alias("user_id"), normalize_key("Hash").alias("post_key"))
                         .agg(F.count(F.lit(1)).alias("rows")).where("user_id is not null and post_key is not null"))
    if vectors is not None:
        emb = F.col("embedding")
        bad = F.exists(emb, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
        parts["lengths"] = (vectors.where(emb.isNotNull()).groupBy("model", F.size(emb).alias("len"))
                           .agg(F.count(F.lit(1)).alias("n")))
        parts["vectors"] = (vectors.where(emb.isNotNull() & ~bad)
                           .select(normalize_key("Hash").alias("post_key"), "model", "embedding", "created_at").distinct())
    for name, part in parts.items():
        write_batch(part, f"{root}/{name}", batch_id)
    return author_vectors(spark, root, model)


def author_vectors(spark: SparkSession, root: str, model: str = embedding.DEFAULT_MODEL) -> DataFrame:
    """Mean vector and row count per author from the merged state."""
    rows = (read_batches(spark, f"{root}/posts", POST_ROWS).groupBy("user_id", "post_key").agg(F.sum("rows").alias("rows")))
    vecs = read_batches(spark, f"{root}/vectors", VECTORS).distinct()
    lens = read_batches(spark, f"{root}/lengths", LENGTHS).groupBy("model", "len").agg(F.sum("n").alias("n"))
    schema = "user_id long, embedding array<double>, embedded_posts long"
    modal = lens.groupBy("model").agg(F.max(F.struct("n", "len"))["len"].alias("modal_len"))
    valid = (vecs.join(modal, on="model").where(F.size("embedding") == F.col("modal_len"))
             .select("post_key", "model", "embedding", "created_at"))
    latest = embedding.latest_vectors(valid, model)
    j = rows.join(latest, on="post_key")
    w = modal.where(F.col("model") == model).first()
    width = None if w is None else w["modal_len"]
    if width is None:
        return spark.createDataFrame([], schema)
    r = F.col("rows")
    aggs = [(F.sum(r * F.col("embedding")[i].cast("double")) / F.sum(r)).alias(f"_m{i}") for i in range(width)]
    m = j.groupBy("user_id").agg(F.sum(r).cast("long").alias("embedded_posts"), *aggs)
    return m.select("user_id", F.array(*[F.col(f"_m{i}") for i in range(width)]).alias("embedding"),
                    "embedded_posts")
