"""Engagement of posts and authors.

Reactions and replies point at posts by reference.  Both are reduced to one
count row per normalised post key *before* any join, so a viral post's
millions of reactions become one row early (partial aggregation absorbs the
hot key) and no join fans reactions out against replies.  Author metrics
pre-aggregate posts per raw id as well, so a group of repeated post rows is
collapsed map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.keys import event_time, has_text, is_reply, normalize_key, ref_key
from feedlens.functions.text import clean_text, is_usable
from feedlens.operators.ranking import global_row_number

# Weights of likes, recasts and replies in the engagement score.
LIKE_WEIGHT, RECAST_WEIGHT, REPLY_WEIGHT = 1, 3, 5

COUNT_COLUMNS = ("likes_count", "recasts_count", "reply_count", "total_reactions")


def engagement_score(likes: Column | str, recasts: Column | str, replies: Column | str) -> Column:
    """likes + 3 * recasts + 5 * replies."""
    c = [F.col(x) if isinstance(x, str) else x for x in (likes, recasts, replies)]
    return c[0] * LIKE_WEIGHT + c[1] * RECAST_WEIGHT + c[2] * REPLY_WEIGHT


def reaction_counts(reactions: DataFrame) -> DataFrame:
    """Per normalised target key: all reactions, exact 'Like's and exact 'Recast's.

    Rows with a null target form one group with a null key.
    """
    t = F.col("ReactionType")
    return (reactions
            .select(ref_key("TargetCastId").alias("target_key"), t)
            .groupBy("target_key")
            .agg(F.count(F.lit(1)).alias("total_reactions"),
                 F.count_if(F.coalesce(t == "Like", F.lit(False))).alias("likes_count"),
                 F.count_if(F.coalesce(t == "Recast", F.lit(False))).alias("recasts_count")))


def reply_counts(posts: DataFrame) -> DataFrame:
    """Per normalised parent key: the number of direct replies, repeated rows included."""
    return (posts
            .where(is_reply("ParentCastId"))
            .select(ref_key("ParentCastId").alias("parent_key"))
            .groupBy("parent_key")
            .agg(F.count(F.lit(1)).alias("reply_count")))


def engagement_counts(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Reaction and reply counts per post key in one aggregate.

    Reactions and reply edges are unioned and reduced together, so the
    later join to posts needs one exchange, not two.  Null keys are dropped:
    they never match a post.
    """
    return reduce_counts(reaction_contributions(reactions).unionByName(reply_contributions(posts)))


def reaction_contributions(reactions: DataFrame) -> DataFrame:
    """One count row per reaction: (key, total_reactions, likes_count, recasts_count, reply_count)."""
    t = F.col("ReactionType")
    return reactions.select(
        ref_key("TargetCastId").alias("key"),
        F.lit(1).cast("long").alias("total_reactions"),
        F.coalesce(t == "Like", F.lit(False)).cast("long").alias("likes_count"),
        F.coalesce(t == "Recast", F.lit(False)).cast("long").alias("recasts_count"),
        F.lit(0).cast("long").alias("reply_count"))


def reply_contributions(posts: DataFrame) -> DataFrame:
    """One count row per reply edge."""
    zero = F.lit(0).cast("long")
    return posts.where(is_reply("ParentCastId")).select(
        ref_key("ParentCastId").alias("key"),
        zero.alias("total_reactions"), zero.alias("likes_count"), zero.alias("recasts_count"),
        F.lit(1).cast("long").alias("reply_count"))


def reduce_counts(contributions: DataFrame) -> DataFrame:
    """Sum count rows per non-null key."""
    return (contributions.where(F.col("key").isNotNull())
            .groupBy("key")
            .agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS]))


def _with_counts(df: DataFrame, counts: DataFrame, key: str = "post_key") -> DataFrame:
    joined = df.join(counts.withColumnRenamed("key", key), on=key, how="left")
    return joined.select(*df.columns, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                        for c in COUNT_COLUMNS])


def post_engagement(posts: DataFrame, reactions: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """One row per post row with its reaction and reply counts and engagement score."""
    if counts is None:
        counts = engagement_counts(posts, reactions)
    base = posts.select(
        F.col("Fid").alias("user_id"),
        F.col("Hash").alias("post_hash"),
        normalize_key("Hash").alias("post_key"),
        F.col("Text").alias("text"),
        event_time("Timestamp").alias("datetime"))
    out = _with_counts(base, counts)
    return out.select(
        "user_id", "post_hash", "post_key", "text", "datetime",
        "likes_count", "recasts_count", "reply_count", "total_reactions",
        engagement_score("likes_count", "recasts_count", "reply_count").alias("engagement_score"))


def user_metrics(posts: DataFrame, reactions: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per-author engagement over posts that have text, before any minimum or ranking.

    ``cast_count`` counts distinct raw post ids; sums and averages run over
    post rows, so a repeated row counts twice.  A null author id is one group.
    """
    if counts is None:
        counts = engagement_counts(posts, reactions)
    return user_metrics_from(posts_with_text_per_id(posts), counts)


def posts_with_text_per_id(posts: DataFrame) -> DataFrame:
    """Post rows with text counted per (author, raw id, key): repeated rows collapse map-side."""
    return (posts.where(has_text("Text"))
            .groupBy(F.col("Fid").alias("user_id"), F.col("Hash").alias("post_hash"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("post_key", normalize_key("post_hash")))


def user_metrics_from(per_post: DataFrame, counts: DataFrame) -> DataFrame:
    """Author metrics from per-id row counts (user_id, post_hash, post_key, rows) and key counts."""
    joined = _with_counts(per_post, counts)
    r = F.col("rows")
    m = (joined.groupBy("user_id")
         .agg(F.count("post_hash").alias("cast_count"),
              F.sum(r * F.col("likes_count")).alias("total_likes"),
              F.sum(r * F.col("recasts_count")).alias("total_recasts"),
              F.sum(r * F.col("total_reactions")).alias("total_reactions"),
              F.sum(r * F.col("reply_count")).alias("total_replies"),
              F.sum(r).alias("rows")))
    return m.select(
        "user_id", "cast_count", "total_likes", "total_recasts", "total_reactions", "total_replies",
        (F.col("total_likes") / F.col("rows")).alias("avg_likes_per_cast"),
        (F.col("total_recasts") / F.col("rows")).alias("avg_recasts_per_cast"),
        (F.col("total_replies") / F.col("rows")).alias("avg_replies_per_cast"),
        engagement_score("total_likes", "total_recasts", "total_replies").alias("popularity_score"))


TOP_USER_COLUMNS = ("user_id", "cast_count", "total_likes", "total_recasts", "total_replies",
                    "total_reactions", "popularity_score")


def active_users(metrics: DataFrame, min_casts: int = 5) -> DataFrame:
    """Authors with at least ``min_casts`` distinct posts with text (the ranking's HAVING)."""
    return metrics.where(F.col("cast_count") >= min_casts).select(*TOP_USER_COLUMNS)


def top_users(metrics: DataFrame, n: int = 1000, min_casts: int = 5) -> DataFrame:
    """The ``n`` eligible authors with the highest popularity score.

    Ties are broken by author id so reruns agree.  This is a bounded top-k:
    Spark keeps ``n`` rows per partition and merges them.
    """
    return (active_users(metrics, min_casts)
            .orderBy(F.desc("popularity_score"), F.asc_nulls_last("user_id"))
            .limit(n))


def top_user_summary(top: DataFrame) -> DataFrame:
    """One row: number of authors, score range and post-count spread."""
    return top.agg(
        F.count(F.lit(1)).alias("users"),
        F.min("popularity_score").alias("min_score"),
        F.max("popularity_score").alias("max_score"),
        F.avg("cast_count").alias("mean_casts"),
        F.min("cast_count").alias("min_casts"),
        F.max("cast_count").alias("max_casts"))


def usable_posts(engagement: DataFrame, min_chars: int = 11) -> DataFrame:
    """Post rows with text whose cleaned text has at least ``min_chars`` characters."""
    # As a generated column the text is cleaned once a row; a plain one would be computed for the filter and again for the result.
    out = (engagement.where(has_text("text"))
           .select("*", F.explode(F.array(clean_text("text"))).alias("cleaned_text"))
           .where(is_usable("cleaned_text", min_chars)))
    return out.select("user_id", "post_hash", "post_key", "text", "cleaned_text", "datetime",
                      "likes_count", "recasts_count", "reply_count", "engagement_score")


def usable_posts_of_authors(posts: DataFrame, reactions: DataFrame, counts: DataFrame, users: DataFrame,
                            users_bounded: bool = True) -> DataFrame:
    """The usable posts of the given authors, with engagement counts from the whole feed.

    Raw posts are narrowed to the authors first (a semi join on a broadcast
    of the bounded author table), so only their posts are joined to the
    counts and run through the cleaning rule.  ``counts`` covers every post,
    since replies from any author count.
    """
    ids = users.select(F.col("user_id").alias("Fid")).where(F.col("Fid").isNotNull())
    if users_bounded:
        ids = F.broadcast(ids)
    own = posts.join(ids, on="Fid", how="left_semi")
    return usable_posts(post_engagement(own, reactions, counts))


def user_timeline(posts: DataFrame, reactions: DataFrame, user_id: int) -> DataFrame:
    """One author's usable posts, newest first, numbered from 1.

    Only reactions and replies to that author's posts are counted.
    """
    own = posts.where(F.col("Fid") == F.lit(user_id))
    keys = own.select(normalize_key("Hash").alias("key")).distinct()
    counts = reduce_counts(reaction_contributions(reactions).unionByName(reply_contributions(posts))
                           .join(keys, on="key", how="left_semi"))
    rows = usable_posts(post_engagement(own, reactions, counts))
    numbered = global_row_number(rows, [F.desc_nulls_last("datetime"), F.asc("post_hash")])
    return numbered.select(
        "position", "post_hash", "text", "datetime", "likes_count", "recasts_count", "reply_count",
        "cleaned_text")


def viral_posts(posts: DataFrame, reactions: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` post keys with the highest engagement score across the feed.

    Repeated rows of a post are reduced to one before the counts are joined.
    """
    per_key = (posts.select(normalize_key("Hash").alias("post_key"), F.col("Fid").alias("user_id"))
               .where(F.col("post_key").isNotNull())
               .groupBy("post_key")
               .agg(F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("rows")))
    scored = _with_counts(per_key, engagement_counts(posts, reactions)).drop("total_reactions").withColumn(
        "engagement_score", engagement_score("likes_count", "recasts_count", "reply_count"))
    return scored.orderBy(F.desc("engagement_score"), F.asc("post_key")).limit(n)
