"""Profiles and data-quality checks of the raw feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.keys import event_time, normalize_key, ref_key


def _profile_rows(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Posts and reactions as one narrow stream, so one scan pass feeds one aggregate."""
    p = posts.select(F.lit(1).alias("is_post"), F.col("Fid").alias("fid"),
                     normalize_key("Hash").alias("post_key"), F.lit(None).cast("string").alias("target_key"),
                     event_time("Timestamp").alias("datetime"))
    r = reactions.select(F.lit(0).alias("is_post"), F.lit(None).cast("long").alias("fid"),
                         F.lit(None).cast("string").alias("post_key"), ref_key("TargetCastId").alias("target_key"),
                         F.lit(None).cast("timestamp_ntz").alias("datetime"))
    return p.unionByName(r)


def dataset_profile(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """One row: post rows, reaction rows, distinct authors, first and last post time."""
    rows = _profile_rows(posts, reactions)
    return rows.agg(
        F.sum("is_post").cast("long").alias("posts"),
        F.sum(1 - F.col("is_post")).cast("long").alias("reactions"),
        F.count_distinct("fid").alias("authors"),
        F.min("datetime").alias("first_post"),
        F.max("datetime").alias("last_post"))


def approx_dataset_profile(posts: DataFrame, reactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As dataset_profile with HyperLogLog++ distinct counts of authors, post keys and target keys.

    Each distinct count is a mergeable sketch, so the whole profile is one
    aggregation with no shuffle of keys; ``rsd`` is the relative standard
    deviation of each estimate.
    """
    rows = _profile_rows(posts, reactions)
    return rows.agg(
        F.sum("is_post").cast("long").alias("posts"),
        F.sum(1 - F.col("is_post")).cast("long").alias("reactions"),
        F.approx_count_distinct("fid", rsd).alias("authors"),
        F.approx_count_distinct("post_key", rsd).alias("post_keys"),
        F.approx_count_distinct("target_key", rsd).alias("target_keys"),
        F.min("datetime").alias("first_post"),
        F.max("datetime").alias("last_post"))


def approx_top_targets(reactions: DataFrame, min_share: float = 0.01, max_items: int = 10000) -> DataFrame:
    """Target keys drawing at least ``min_share`` of all keyed reactions, from a frequent-items sketch.

    ``approx_top_k`` keeps a mergeable frequent-items sketch of ``max_items``
    counters per partition, so no per-key count is ever shuffled.  Its count
    error is at most about 3.5 / max_items of the keyed rows (0.035% at the
    default), so keeping estimates of at least three quarters of the share
    returns every key at or above ``min_share`` and none below half of it.
    """
    keys = reactions.select(ref_key("TargetCastId").alias("target_key")).where(F.col("target_key").isNotNull())
    cutoff = 0.75 * min_share
    k = int(1.0 / cutoff) + 2
    sketch = keys.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(target_key, {k}, {int(max_items)})").alias("top"))
    items = sketch.select("n", F.explode("top").alias("t"))
    return (items.where(F.col("t.count") >= F.col("n") * F.lit(cutoff))
            .select(F.col("t.item").cast("string").alias("target_key"),
                    F.col("t.count").cast("long").alias("est_reactions")))


def unmatched_reactions(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """One row: reactions, null targets, targets matching no post key, and the matched rest."""
    per_target = (reactions.select(ref_key("TargetCastId").alias("key"))
                  .groupBy("key").agg(F.count(F.lit(1)).alias("n")))
    post_keys = (posts.select(normalize_key("Hash").alias("key")).where(F.col("key").isNotNull())
                 .distinct().withColumn("known", F.lit(True)))
    j = per_target.join(post_keys, on="key", how="left")
    n = F.col("n")
    return j.agg(
        F.sum(n).cast("long").alias("reactions"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), n)), F.lit(0)).cast("long").alias("null_targets"),
        F.coalesce(F.sum(F.when(F.col("key").isNotNull() & F.col("known").isNull(), n)), F.lit(0))
        .cast("long").alias("unmatched"),
        F.coalesce(F.sum(F.when(F.col("known"), n)), F.lit(0)).cast("long").alias("matched"))


def reaction_type_mix(reactions: DataFrame) -> DataFrame:
    """Rows per raw reaction type (exact match, null as one row) and how each is counted."""
    t = F.col("reaction_type")
    return (reactions.groupBy(F.col("ReactionType").alias("reaction_type"))
            .agg(F.count(F.lit(1)).alias("reactions"))
            .withColumn("counted_as",
                        F.when(t == "Like", "like").when(t == "Recast", "recast").otherwise("other")))
