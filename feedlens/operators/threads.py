"""Conversations rebuilt from reply links of any depth.

Every post has at most one parent.  Links are followed by doubling: each pass
replaces a post's link by its target's link, so a reply chain of length d
takes about log2(d) passes.  Each pass is stored, which keeps plans short and
lets adaptive execution split the posts that wait for one busy parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.keys import event_time, is_reply, normalize_key, ref_key
from feedlens.sources.sinks import write_table


def _follow(links: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, int]:
    """Follow (post_key, parent_key) links to their ends.

    Returns (ended, open, left): ended has post_key, root_key and depth.  The
    ``left`` posts in open lead into loops; ``target`` is then on the loop and
    ``least`` the smallest key passed on the way.
    """
    state = write_table(links.select("post_key", F.col("parent_key").alias("target"), F.lit(1).cast("long").alias("depth"),
                                     F.col("post_key").alias("least"), F.lit(False).alias("ended")), f"{folder}/0")
    passes, left, steps = 0, state.count(), 1
    stuck = False
    while left and not (stuck and steps >= left):
        ahead = state.select(F.col("post_key").alias("target"), F.col("target").alias("next"),
                             F.col("depth").alias("more"), F.col("least").alias("least_ahead"),
                             F.col("ended").alias("ended_ahead"))
        waiting = state.where(~F.col("ended")).join(ahead, on="target", how="left")
        moved = waiting.select(
            "post_key", F.coalesce("next", "target").alias("target"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.least("least", "least_ahead").alias("least"), F.coalesce("ended_ahead", F.lit(True)).alias("ended"))
        passes += 1
        state = write_table(state.where("ended").unionByName(moved), f"{folder}/{passes}")
        now, steps = state.where(~F.col("ended")).count(), steps * 2
        # Chains that end keep ending one after another; once none does, only loops are left.
        stuck, left = now == left, now
    ended = state.where("ended").select("post_key", F.col("target").alias("root_key"), "depth")
    return ended, state.where(~F.col("ended")), left


def thread_roots(links: DataFrame, folder: str) -> DataFrame:
    """(post_key, root_key, depth) of every linked post; the smallest key of a loop is its root."""
    ended, open_, left = _follow(links, f"{folder}/links")
    if not left:
        return ended
    # After as many steps as there are open posts, every target lies on a loop, and every post of a loop is a target.
    on_loop = open_.select(F.col("target").alias("post_key")).distinct()
    heads = open_.join(on_loop, on="post_key", how="left_semi").where(F.col("least") == F.col("post_key"))
    cut = (links.join(open_.select("post_key"), on="post_key", how="left_semi")
           .join(heads.select("post_key"), on="post_key", how="left_anti"))
    return ended.unionByName(_follow(cut, f"{folder}/loops")[0])


def reply_threads(posts: DataFrame, folder: str) -> DataFrame:
    """One row per conversation: its root, posts, authors, depth and time span.

    ``folder`` takes the passes' tables.  A root that is not in ``posts``
    names the thread but is not counted.  A post with several parents among
    its repeated rows keeps the smallest.
    """
    rows = posts.select(normalize_key("Hash").alias("post_key"), F.col("Fid").alias("user_id"),
                        event_time("Timestamp").alias("at"),
                        F.when(is_reply("ParentCastId"), ref_key("ParentCastId")).alias("parent_key"))
    rows = rows.where(F.col("post_key").isNotNull())
    links = (rows.where(F.col("parent_key") != "").groupBy("post_key").agg(F.min("parent_key").alias("parent_key")))
    roots = thread_roots(write_table(links, f"{folder}/parents"), folder)
    placed = rows.join(roots, on="post_key", how="left").select(
        F.coalesce("root_key", "post_key").alias("root_key"), "post_key", "user_id", "at",
        F.coalesce("depth", F.lit(0)).alias("depth"))
    span = [F.max("depth").alias("depth"), F.min("first_post").alias("first_post"), F.max("last_post").alias("last_post")]
    # Repeated rows, then an author's posts, are reduced first: one thread may hold a large part of the feed.
    per_post = placed.groupBy("root_key", "user_id", "post_key").agg(
        F.max("depth").alias("depth"), F.min("at").alias("first_post"), F.max("at").alias("last_post"))
    per_author = per_post.groupBy("root_key", "user_id").agg(*span)
    authors = per_author.groupBy("root_key").agg(F.count("user_id").alias("authors"), *span).where(F.col("depth") > 0)
    counts = (per_post.select("root_key", "post_key").distinct().groupBy("root_key")
              .agg(F.count(F.lit(1)).alias("posts"),
                   F.max(F.col("post_key") == F.col("root_key")).alias("root_found")))
    return authors.join(counts, on="root_key").select(
        "root_key", "root_found", "posts", "authors", F.col("depth").cast("int").alias("depth"), "first_post", "last_post")
