"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is the bitwise majority of the hashes of all word shingles.
Two fingerprints within ``max_bits`` differing bits agree on at least
``BLOCKS - max_bits`` of ``BLOCKS`` bit blocks, so pairs meet under a key made
of that many blocks.  Only distinct fingerprints take part, however many
documents share one, and each bucket of a key gives a spanning forest of its
links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.frames import stored, text_of, unused_name, with_workers

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCKS = 7
# Buckets of more than twice as many members are dealt out in pairs of chunks of about this size.
BUCKET_CHUNK = 20_000

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    bit is set when more than half of the shingle hashes (XXH64) have it.
    Shorter texts are one shingle; null and texts without words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in zip(*(words[i:] for i in range(k)))], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document; the 64 bits are held in a signed long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64).view(np.int64))

    return with_workers(docs).select("doc_id", of(text_of()).alias("fingerprint"))


def _forest(keys: np.ndarray, prints: np.ndarray, sides: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever is linked within each run of equal keys, without links that add nothing.

    Rows with side 1 and 2 are compared with each other only, rows with side 0 with all.
    """
    n = len(keys)
    parent = np.arange(n)
    ends: list[tuple[int, int]] = []
    first = np.arange(n)
    for lag in range(1, n):
        first = first[first + lag < n]
        first = first[keys[first] == keys[first + lag]]
        if not len(first):
            break
        other = first + lag
        near = np.bitwise_count((prints[first] ^ prints[other]).view(np.uint64)) <= max_bits
        near &= ((sides[first] == 0) | (sides[first] != sides[other])) & (parent[first] != parent[other])
        for a, b in zip(first[near].tolist(), other[near].tolist(), strict=True):
            i, j = a, b
            while parent[i] != i:
                i = parent[i]
            while parent[j] != j:
                j = parent[j]
            if i != j:
                parent[max(i, j)] = min(i, j)
                ends.append((a, b))
        while near.any() and (parent[parent] != parent).any():
            parent = parent[parent]
    at = np.array(ends, np.int64).reshape(-1, 2)
    return prints[at[:, 0]], prints[at[:, 1]]


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroups batches sorted by key so that no run of equal keys is torn."""
    rest = None
    for frame in chain(frames, [None]):
        if frame is not None:
            rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if rest is None or not len(rest):
            continue
        keys = rest["key"].to_numpy()
        whole = len(keys) if frame is None else int(np.searchsorted(keys, keys[-1]))
        if whole:
            yield rest.iloc[:whole]
            rest = rest.iloc[whole:]


def dealt_out(keyed: DataFrame, chunk: int) -> DataFrame:
    """(key, fingerprint, side): ``keyed`` with each large bucket split into buckets for all pairs of its chunks.

    A hash of the fingerprint gives the chunk, before any members of the bucket
    come together.  Sides 1 and 2 are the two chunks of a pair; side 0 is a
    whole bucket, or a chunk that meets itself.
    """
    # At most one row for every 2 * chunk members, so that it can be sent to all tasks.
    large = keyed.groupBy("key").count().filter(F.col("count") > 2 * chunk).select(
        "key", F.ceil(F.col("count") / chunk).cast("int").alias("chunks"))
    own, other, chunks = F.col("own"), F.col("other"), F.coalesce("chunks", F.lit(1))
    return (keyed.join(F.broadcast(large), "key", "left")
            .select("key", "fingerprint", "chunks", F.pmod(F.xxhash64("fingerprint"), chunks).cast("int").alias("own"),
                    F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
            .select(F.when(F.col("chunks").isNull(), F.col("key")).otherwise(
                        F.xxhash64("key", F.least(own, other), F.greatest(own, other))).alias("key"), "fingerprint",
                    F.when(own == other, 0).when(own < other, 1).otherwise(2).cast("tinyint").alias("side")))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, chunk: int = BUCKET_CHUNK) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one row per distinct value of ``fingerprint``.  The links
    span the same groups as all close pairs would.  Buckets of more than
    twice ``chunk`` members are compared as pairs of chunks, in many tasks.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {BLOCKS - 1}")
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [int(np.uint64(sum(c)).view(np.int64)) for c in combinations(blocks, BLOCKS - max_bits)]
    fp = F.col("fingerprint")
    keyed = prints.select(fp, F.explode(F.array(*[
        F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("key"))

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _runs(frames):
            u, v = _forest(part["key"].to_numpy(), part["fingerprint"].to_numpy(), part["side"].to_numpy(), max_bits)
            yield pd.DataFrame({"u": u, "v": v})

    return with_workers(dealt_out(keyed, chunk)).repartition("key").sortWithinPartitions("key").mapInPandas(
        linked, "u long, v long")


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents belong together when a chain of fingerprints, each within
    ``max_bits`` bits of the next, joins them; ``component_id`` is the least
    doc_id of the group.  Null and empty texts share fingerprint 0 and so form
    a group.  Repeated rows come back as often as they are given.  Rows
    without a doc_id are linked too but never name a group; a group of only
    such rows has a null id.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, words_per_shingle))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    rooted = connected_components(near_links(firsts.select("fingerprint"), max_bits)).join(
        firsts, F.col("node") == F.col("fingerprint")).select("fingerprint", "root", "first_id")
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("group_id"))
    linked = rooted.join(groups, "root").select("fingerprint", "group_id")
    # Stored, so that the join below is free to split a fingerprint that very many documents share.
    named = stored(firsts.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with all its columns, without the documents whose group has a smaller doc_id.

    Rows equal in doc_id and text count as one document and stay once.  Rows
    without a doc_id stay, apart from such repeats.
    """
    others = near_duplicates(docs, words_per_shingle, max_bits).filter("doc_id <> component_id").select("doc_id")
    print_of_text = unused_name(docs, "text_hash")
    return (docs.join(others, "doc_id", "left_anti").select(*docs.columns)
            .withColumn(print_of_text, F.xxhash64("text")).dropDuplicates(["doc_id", print_of_text]).drop(print_of_text))
