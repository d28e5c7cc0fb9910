"""Shards of near-equal bytes that never split a group of equal texts.

Texts are ordered by hash and gathered into ``2 ** GROUP_BITS`` atomic groups
of neighbouring hashes, so equal texts are always in one group.  Over the
ordered group sizes a binary search finds the smallest capacity with which a
greedy pass needs no more shards than asked for; the shards are cut there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import stored, text_of

# The table of group sizes is all that the driver sees; it has 2 ** 18 rows at most.
GROUP_BITS = 18
ROW_BYTES = 8


def greedy_cuts(total: np.ndarray, capacity: int) -> list[int]:
    """Ends of the shards that a greedy pass fills up to ``capacity``; ``total`` holds the running group sizes."""
    ends, done = [], 0
    while not ends or ends[-1] < len(total):
        end = int(np.searchsorted(total, done + capacity, side="right"))
        if ends and end == ends[-1] or end == 0:
            raise ValueError("a group is larger than the capacity")
        ends.append(end)
        done = int(total[end - 1])
    return ends


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Ends of at most ``shards`` runs of ``sizes`` whose largest sum is as small as can be."""
    if not len(sizes):
        return []
    total = np.cumsum(sizes, dtype=np.int64)
    low, high = max(int(np.max(sizes)), -(-int(total[-1]) // shards)), int(total[-1])
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(total, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return greedy_cuts(total, low)


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``; a null text counts
    as empty.  ``slot`` numbers a shard's rows from 0 without gaps, in order of
    text hash and doc_id.  Shards differ in size only as far as the largest
    group of equal texts forces them to; with fewer groups than shards some
    stay empty.  An empty table gives an empty result.  Other columns are
    ignored.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = text_of()
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"),
                       F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int").alias("group"))
    # Sorting by group and doc_id lets a group with very many copies span several partitions.
    rows = stored(rows.repartitionByRange("group", "doc_id").sortWithinPartitions("group", "doc_id", "text_crc32")
                  .withColumn("place", F.monotonically_increasing_id()))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size")).toPandas().sort_values("group")
    ends = minimax_cuts(groups["size"].to_numpy(), shards)
    firsts = [int(groups["group"].iloc[e]) for e in ends[:-1]]
    shard = sum(((F.col("group") >= g).cast("int") for g in firsts), F.lit(0))
    part = F.shiftright("place", 33)
    # One row for each partition and shard: how many rows of the shard lie before it, and where it starts.
    pieces = (rows.groupBy(part.alias("part"), shard.alias("shard"))
              .agg(F.count("*").alias("n"), F.min("place").alias("start")).toPandas().sort_values(["shard", "part"]))
    pieces["before"] = pieces.groupby("shard")["n"].cumsum() - pieces["n"]
    pieces["shift"] = pieces["before"] - pieces["start"]
    shifts = docs.sparkSession.createDataFrame(
        [(int(p), int(s), int(x)) for p, s, x in pieces[["part", "shard", "shift"]].itertuples(index=False)],
        "part long, shard int, shift long")
    return (rows.withColumn("shard", shard).withColumn("part", part).join(F.broadcast(shifts), ["part", "shard"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot")))
