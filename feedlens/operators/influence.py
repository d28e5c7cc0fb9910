"""Accounts ranked by who engages with them: attention from influential accounts counts more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.keys import is_reply, normalize_key, ref_key
from feedlens.operators.engagement import engagement_score
from feedlens.sources.sinks import write_table

# Share of an account's influence that follows its engagement; the rest is spread evenly over all accounts.
PASSED_ON = 0.85
STEPS_PER_PASS = 6
# Largest relative change of an account in the last step.
TOLERANCE = 1e-9


def engagement_links(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """(giver, user_id, weight): the weighted likes, recasts and replies of one account to another's posts.

    A post that several accounts claim belongs to the smallest id.  Links to
    oneself, of unknown accounts and of weight 0 are left out.
    """
    none, kind = F.lit(0), F.col("ReactionType")
    liked = engagement_score((kind == "Like").cast("long"), (kind == "Recast").cast("long"), none)
    acts = (reactions.where(kind.isin("Like", "Recast"))
            .select(F.col("Fid").alias("giver"), ref_key("TargetCastId").alias("post_key"), liked.alias("weight"))
            .unionByName(posts.where(is_reply("ParentCastId")).select(
                F.col("Fid").alias("giver"), ref_key("ParentCastId").alias("post_key"),
                engagement_score(none, none, F.lit(1)).alias("weight"))))
    owners = (posts.where("Fid is not null").groupBy(normalize_key("Hash").alias("post_key"))
              .agg(F.min("Fid").alias("user_id")))
    return (acts.where("giver is not null").groupBy("giver", "post_key").agg(F.sum("weight").alias("weight"))
            .join(owners, on="post_key").where("giver != user_id")
            .groupBy("giver", "user_id").agg(F.sum("weight").cast("long").alias("weight")).where("weight > 0"))


def influence(links: DataFrame, folder: str, most_passes: int = 100) -> DataFrame:
    """(user_id, influence, received) of every account in ``links``; influence sums to 1.

    What accounts without links of their own would pass on is spread evenly,
    like everyone's base share, so both are one constant that scales the
    result.  The steps therefore solve x = 1 + 0.85 * received x, and the sum
    of x scales it at the end.  Accounts that receive nothing stay at 1 and
    need no row.  The sum of x would settle slowest, but what it must be is
    known from what a step passes on, so every pass corrects it.  ``folder``
    takes the tables of links and of every pass.
    """
    links = write_table(links, f"{folder}/links")
    given = links.groupBy(F.col("giver").alias("by")).agg(F.sum("weight").alias("given"))
    shares = write_table(links.join(given, on=F.col("giver") == F.col("by")).select(
        "giver", "user_id", (F.col("weight") / F.col("given")).alias("share")), f"{folder}/shares")
    # Kept by giver, so that steps move accounts to their links and never the links.
    shares = shares.repartition(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), "giver").persist()

    def step(x: DataFrame) -> DataFrame:
        before = x.select(F.col("user_id").alias("giver"), "x")
        return shares.join(before, on="giver", how="left").groupBy("user_id").agg(
            (1 + PASSED_ON * F.sum(F.col("share") * F.coalesce("x", F.lit(1.0)))).alias("x"))

    receivers = links.select("user_id").distinct()
    only_givers = given.join(receivers, on=F.col("by") == F.col("user_id"), how="left_anti").count()
    fixed = receivers.count() + PASSED_ON * only_givers
    x = receivers.withColumn("x", F.lit(1.0))
    for i in range(most_passes):
        for _ in range(STEPS_PER_PASS - 1):
            x = step(x)
        last = write_table(x, f"{folder}/{i}_last")
        x = write_table(step(last), f"{folder}/{i}")
        change, growth = x.join(last.withColumnRenamed("x", "was"), on="user_id").agg(
            F.max(F.abs(F.col("x") / F.col("was") - 1)), F.sum(F.col("x") - F.col("was"))).first()
        if (change or 0.0) <= TOLERANCE:
            break
        x = last.withColumn("x", F.col("x") * F.lit(fixed / (fixed - growth)))
    shares.unpersist()
    received = links.groupBy("user_id").agg(F.sum("weight").alias("received"))
    accounts = (links.select("user_id").union(links.select("giver")).distinct()
                .join(received, on="user_id", how="left").join(x, on="user_id", how="left")
                .fillna({"x": 1.0, "received": 0}))
    total = accounts.agg(F.sum("x")).first()[0]
    return accounts.select("user_id", (F.col("x") / F.lit(total)).alias("influence"), "received")
