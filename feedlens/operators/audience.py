"""Active authors, reacting users and dominant posts over any period, from one stored summary per day.

A day's summary holds counts, HyperLogLog sketches of its users, and the exact
counts of the few targets that draw a fair share of its reactions.  All of
these add up, so a period never needs the feed itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.keys import event_time, ref_key
from feedlens.operators.ranking import broadcast_if_small

# Sketches of 2^12 registers: a standard error of about 1.6%.
SKETCH_BITS = 12
# A day keeps targets with at least this share of its keyed reactions, so at most 200.  What a target loses on the
# days that don't keep it is below this share of any period.
KEPT_SHARE = 0.005
HOT_SHARE = 0.05


def daily_summaries(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """One row for each day with posts or reactions; rows without a time are left out.

    Columns: day, posts, reactions, keyed (reactions with a target), the
    sketches authors and reactors, and targets (structs of target_key and n).
    """
    day = event_time("Timestamp").cast("date").alias("day")
    written = (posts.where("Timestamp is not null").groupBy(day)
               .agg(F.count(F.lit(1)).alias("posts"), F.hll_sketch_agg("Fid", F.lit(SKETCH_BITS)).alias("authors")))
    rows = reactions.where("Timestamp is not null").select(day, "Fid", ref_key("TargetCastId").alias("target_key"))
    drawn = rows.groupBy("day").agg(F.count(F.lit(1)).alias("reactions"), F.count("target_key").alias("keyed"),
                                    F.hll_sketch_agg("Fid", F.lit(SKETCH_BITS)).alias("reactors"))
    totals = broadcast_if_small(drawn.select("day", "keyed"), 100_000)
    targets = (rows.where("target_key is not null").groupBy("day", "target_key").agg(F.count(F.lit(1)).alias("n"))
               .join(totals, on="day").where(F.col("n") >= KEPT_SHARE * F.col("keyed"))
               .groupBy("day").agg(F.collect_list(F.struct("target_key", "n")).alias("targets")))
    return written.join(drawn, on="day", how="full").join(targets, on="day", how="left").fillna(0, ["posts", "reactions", "keyed"])


def audience_over_time(summaries: DataFrame, lengths: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """One row per day of ``summaries`` and length: the period of so many days that ends with the day.

    ``authors`` and ``reactors`` are estimates.  ``hot_targets`` has every
    target with ``HOT_SHARE`` of the period's keyed reactions or more, and
    none that falls short of it by more than a fifth.
    """
    ends = summaries.select(F.col("day").alias("end"))
    spans = (summaries.select("day", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("days"))
             .select("day", "days", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("later"))
             .select("day", "days", F.date_add("day", F.col("later")).alias("end"))
             .join(ends, on="end", how="left_semi"))
    parts = summaries.join(spans, on="day")
    totals = parts.groupBy("end", "days").agg(
        *[F.sum(c).alias(c) for c in ("posts", "reactions", "keyed")],
        *[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("long").alias(c) for c in ("authors", "reactors")])
    hot = (parts.select("end", "days", F.explode("targets").alias("t"))
           .groupBy("end", "days", "t.target_key").agg(F.sum("t.n").alias("n"))
           .join(totals.select("end", "days", "keyed"), on=["end", "days"])
           .where(F.col("n") >= (HOT_SHARE - KEPT_SHARE) * F.col("keyed"))
           .groupBy("end", "days").agg(F.collect_list("target_key").alias("hot_targets")))
    return totals.join(hot, on=["end", "days"], how="left").select(
        F.col("end").alias("day"), "days", "posts", "reactions", "authors", "reactors",
        F.coalesce("hot_targets", F.array().cast("array<string>")).alias("hot_targets"))
