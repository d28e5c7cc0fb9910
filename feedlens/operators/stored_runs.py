"""Reports over stored clustering and labelling runs.

Cluster numbers mean nothing outside their run, so every report keeps runs
apart.  Memberships are tables of (run_date, user_id, cluster) in which
repeated rows count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.keys import WHITE_SPACE, has_text, is_reply, normalize_key, ref_key
from feedlens.functions.text import TOKEN_PATTERN, clean_text, is_usable
from feedlens.operators.engagement import engagement_score
from feedlens.operators.ranking import broadcast_if_small
from feedlens.session import ship_code
from feedlens.sources.sinks import write_table

# An odd number whose products spread over all values of their first byte, which is a piece's place in a sketch of 256 bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
LABELS_AT_ONCE = 64
PAIRS_AT_ONCE = 1 << 14


def _members(runs: DataFrame) -> DataFrame:
    return runs.select("run_date", "user_id", "cluster").distinct()


def cluster_drift(runs: DataFrame) -> DataFrame:
    """Authors per (cluster before, cluster after) between each run and the one before it.

    An author missing from one of the two runs has a null cluster there.
    ``share`` is relative to the earlier cluster's members.
    """
    members = _members(runs)
    by_date = Window.orderBy("run_date")
    # One row per run, so a single window partition is fine.
    dates = members.select("run_date").distinct().select(
        "run_date", F.lag("run_date").over(by_date).alias("previous_date"),
        F.lead("run_date").over(by_date).alias("next_date"))
    dated = members.join(broadcast_if_small(dates), on="run_date")
    none = F.lit(None).cast("int")
    arrivals = dated.where(F.col("previous_date").isNotNull()).select(
        "run_date", "previous_date", "user_id", none.alias("from_cluster"), F.col("cluster").alias("to_cluster"))
    departures = dated.where(F.col("next_date").isNotNull()).select(
        F.col("next_date").alias("run_date"), F.col("run_date").alias("previous_date"), "user_id",
        F.col("cluster").alias("from_cluster"), none.alias("to_cluster"))
    moves = (arrivals.unionByName(departures)
             .groupBy("run_date", "previous_date", "user_id")
             .agg(F.max("from_cluster").alias("from_cluster"), F.max("to_cluster").alias("to_cluster"))
             .groupBy("run_date", "previous_date", "from_cluster", "to_cluster")
             .agg(F.count(F.lit(1)).alias("authors")))
    before = F.sum("authors").over(Window.partitionBy("run_date", "from_cluster"))
    return moves.withColumn("share", F.when(F.col("from_cluster").isNotNull(), F.col("authors") / before))


def cluster_interactions(posts: DataFrame, reactions: DataFrame, runs: DataFrame) -> DataFrame:
    """Likes, recasts and replies from the members of one cluster to posts by members of another.

    Acting authors are replaced by their clusters before posts are looked up.
    A viral post is then a few rows per run by the time it is joined, and a
    prolific author likewise.
    """
    zero = F.lit(0).cast("long")
    kind = F.col("ReactionType")
    acts = (reactions.where(kind.isin("Like", "Recast"))
            .select(F.col("Fid").alias("user_id"), ref_key("TargetCastId").alias("post_key"),
                    (kind == "Like").cast("long").alias("likes"), (kind == "Recast").cast("long").alias("recasts"),
                    zero.alias("replies"))
            .unionByName(posts.where(is_reply("ParentCastId")).select(
                F.col("Fid").alias("user_id"), ref_key("ParentCastId").alias("post_key"),
                zero.alias("likes"), zero.alias("recasts"), F.lit(1).cast("long").alias("replies"))))
    sums = [F.sum(c).alias(c) for c in ("likes", "recasts", "replies")]
    members = _members(runs)
    sent = (acts.join(members.withColumnRenamed("cluster", "from_cluster"), on="user_id")
            .groupBy("post_key", "run_date", "from_cluster").agg(*sums))
    owners = (posts.where(F.col("Fid").isNotNull())
              .groupBy(normalize_key("Hash").alias("post_key")).agg(F.min("Fid").alias("user_id")))
    received = sent.join(owners, on="post_key").groupBy("user_id", "run_date", "from_cluster").agg(*sums)
    out = (received.join(members.withColumnRenamed("cluster", "to_cluster"), on=["user_id", "run_date"])
           .groupBy("run_date", "from_cluster", "to_cluster").agg(*sums)
           .withColumn("engagement_score", engagement_score("likes", "recasts", "replies")))
    total = F.sum("engagement_score").over(Window.partitionBy("run_date", "from_cluster"))
    return out.withColumn("share", F.col("engagement_score") / total)


def cluster_keywords(posts: DataFrame, runs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words that set each cluster's members apart from all others of their run.

    A word scores the share of members who use it in a usable post, less the
    same share among the members of the other clusters.  Only positive scores count.
    """
    words = (posts.where(has_text("Text"))
             .select(F.col("Fid").alias("user_id"), clean_text("Text").alias("cleaned_text"))
             .where(is_usable("cleaned_text"))
             .select("user_id", F.explode(F.array_distinct(F.regexp_extract_all(
                 "cleaned_text", F.lit(TOKEN_PATTERN), F.lit(0)))).alias("word"))
             .distinct())
    members = _members(runs)
    sizes = (members.groupBy("run_date", "cluster").agg(F.count(F.lit(1)).alias("members"))
             .withColumn("others", F.sum("members").over(Window.partitionBy("run_date")) - F.col("members")))
    used = words.join(members, on="user_id").groupBy("run_date", "cluster", "word").agg(
        F.count(F.lit(1)).alias("authors"))
    elsewhere = F.sum("authors").over(Window.partitionBy("run_date", "word")) - F.col("authors")
    scored = (used.withColumn("elsewhere", elsewhere)
              .join(broadcast_if_small(sizes), on=["run_date", "cluster"])
              .withColumn("score", F.col("authors") / F.col("members") - F.when(
                  F.col("others") > 0, F.col("elsewhere") / F.col("others")).otherwise(0.0))
              .where(F.col("score") > 0))
    best = Window.partitionBy("run_date", "cluster").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("run_date", "cluster", "rank", "word", "authors", "score"))


def topic_label_agreement(labels: DataFrame) -> DataFrame:
    """How far each two labelling runs of one clustering gave its clusters the same topic labels.

    Labels are compared without case and outer white space.  A cluster counts
    only when both runs labelled it, so a failed labelling does not lower the agreement.
    """
    label = F.btrim(F.lower(F.col("topic.label")), F.lit(WHITE_SPACE))
    given = (labels.select("clustering_id", "label_run", "cluster", F.explode("topics").alias("topic"))
             .select("clustering_id", "label_run", "cluster", label.alias("label"))
             .where(F.col("label") != "").distinct())
    sizes = given.groupBy("clustering_id", "cluster", "label_run").agg(F.count(F.lit(1)).alias("n"))

    def paired(df: DataFrame, on: list[str], *extra: str) -> DataFrame:
        first = df.select(*on, F.col("label_run").alias("run_a"), *[F.col(c).alias(f"{c}_a") for c in extra])
        second = df.select(*on, F.col("label_run").alias("run_b"), *[F.col(c).alias(f"{c}_b") for c in extra])
        return first.join(second, on=on).where(F.col("run_a") < F.col("run_b"))

    pair = ["clustering_id", "run_a", "run_b"]
    pairs = paired(labels.select("clustering_id", "label_run").distinct(), ["clustering_id"])
    compared = paired(sizes, ["clustering_id", "cluster"], "n").groupBy(*pair).agg(
        F.count(F.lit(1)).alias("clusters"), F.sum(F.col("n_a") + F.col("n_b")).alias("given"))
    same = paired(given, ["clustering_id", "cluster", "label"]).groupBy(*pair).agg(F.count(F.lit(1)).alias("shared"))
    joined = pairs.join(compared, on=pair, how="left").join(same, on=pair, how="left").fillna(
        0, ["clusters", "given", "shared"])
    return joined.select(*pair, "clusters", "shared", (F.col("given") - F.col("shared")).alias("labels")).withColumn(
        "agreement", F.when(F.col("labels") > 0, F.col("shared") / F.col("labels")))


def _pieces(label: str) -> Column:
    """The distinct runs of three characters in the label with a space at each end, each as one number."""
    padded = F.concat(F.lit(" "), F.col(label), F.lit(" "))

    def code(i: Column, power: int) -> Column:
        return F.ascii(F.substr(padded, i, F.lit(1))).cast("long") * F.lit(1 << power)

    # A character's code has 21 bits.
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(label)), lambda i: code(i, 42) + code(i + 1, 21) + code(i + 2, 0)))


def _near_pairs(rows: pa.Table, top: int, bottom: int) -> pa.Table:
    """All near pairs between two blocks of labels, or within one, whose rarest common piece is the blocks' own.

    Differing bits of two labels' sketches never outnumber the pieces found in
    one label only, so they rule out most pairs before pieces are compared.
    """
    key, first, second = (rows[c][0].as_py() for c in ("piece", "first", "second"))
    lists = rows["pieces"].combine_chunks()
    size = pc.list_value_length(lists).to_numpy()
    row = np.repeat(np.arange(len(size)), size)
    values = lists.flatten().to_numpy()
    pieces = np.full((len(size), size.max()), -1)
    pieces[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = values
    bits = np.zeros((len(size), 256), bool)
    bits[row, values.astype(np.uint64) * SPREAD >> np.uint64(56)] = True
    sketch = np.packbits(bits, axis=1).view(np.uint64)
    block = rows["block"].to_numpy()
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    found = []
    for at in range(0, len(left), LABELS_AT_ONCE):
        some, others = left[at:at + LABELS_AT_ONCE], right[at:] if first == second else right
        differ = sum(np.bitwise_count(sketch[some, w][:, None] ^ sketch[others, w]).astype(np.int16) for w in range(sketch.shape[1]))
        most = (size[some][:, None] + size[others]) * (bottom - top) // (bottom + top)
        i, j = np.divmod(np.flatnonzero(differ <= most), len(others))
        i, j = some[i], others[j]
        if first == second:
            i, j = i[i < j], j[i < j]
        for part in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[part:part + PAIRS_AT_ONCE], j[part:part + PAIRS_AT_ONCE]
            own, other = pieces[a], pieces[b]
            common = np.zeros(own.shape, bool)
            for c in range(size[b].max()):
                common |= own == other[:, c:c + 1]
            common &= own >= 0
            shared = common.sum(axis=1)
            near = (shared * bottom >= (size[a] + size[b] - shared) * top) & (pieces[a, common.argmax(axis=1)] == key)
            found.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pa.table({"label": rows["label"].take(np.concatenate([a, b])), "near": rows["label"].take(np.concatenate([b, a]))})


def near_labels(labels: DataFrame, share: tuple[int, int] = (3, 5), block_size: int = 8192) -> DataFrame:
    """(label, near): all pairs of different labels, both ways, that share enough of the pieces found in either.

    ``labels`` has distinct labels.  The rarest piece that two near labels
    share is among the rarest few of either: if those of one are all missing in
    the other, too few are left to share.  So labels meet on those pieces only,
    which common pieces hardly ever are.  Labels that meet on one piece are
    dealt into blocks, and each task compares two blocks.
    """
    ship_code(labels.sparkSession)
    top, bottom = share
    pieces = labels.select("label", F.explode(_pieces("label")).alias("piece"))
    counts = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    ordered = (pieces.join(counts, on="piece").groupBy("label")
               .agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("p"))
               .select("label", "p", F.col("p.piece").alias("pieces"), F.size("p").alias("size")))
    # A near label shares at least ceil(size * share) pieces.
    first = F.col("size") - F.ceil(F.col("size") * top / bottom).cast("int") + 1
    blocks = F.ceil(F.col("key.n") / block_size)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    met = (ordered.select("label", "pieces", F.explode(F.slice("p", F.lit(1), first)).alias("key")).where("key.n > 1")
           .select("label", "pieces", F.col("key.piece").alias("piece"), blocks.alias("blocks"))
           .withColumn("block", F.pmod(F.xxhash64("label"), "blocks")).withColumn("other", other)
           .select("label", "pieces", "piece", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    return met.groupBy("piece", "first", "second").applyInArrow(
        lambda rows: _near_pairs(rows, top, bottom), "label string, near string")


def topic_reach(labels: DataFrame, folder: str) -> DataFrame:
    """How many clusters list each topic label, alone and together with nearly equal labels.

    Labels are compared without case and outer white space.  Nearness isn't
    passed on.  ``folder`` takes the table of labels by cluster.
    """
    label = F.btrim(F.lower(F.col("topic.label")), F.lit(WHITE_SPACE))
    listed = write_table(labels.select("clustering_id", "cluster", F.explode("topics").alias("topic"))
                         .select("clustering_id", "cluster", label.alias("label")).where(F.col("label") != "").distinct(),
                         f"{folder}/labels")
    distinct = listed.groupBy("label").agg(F.count(F.lit(1)).alias("clusters"))
    near = write_table(near_labels(distinct.select("label")), f"{folder}/near")
    added = (near.join(listed.withColumnRenamed("label", "near"), on="near")
             .select("label", "clustering_id", "cluster").union(listed.select("label", "clustering_id", "cluster")).distinct()
             .groupBy("label").agg(F.count(F.lit(1)).alias("clusters_together")))
    return (distinct.join(near.groupBy("label").agg(F.count(F.lit(1)).alias("near_labels")), on="label", how="left")
            .join(added, on="label").select("label", F.coalesce("near_labels", F.lit(0)).cast("long").alias("near_labels"),
                                            "clusters", "clusters_together"))
