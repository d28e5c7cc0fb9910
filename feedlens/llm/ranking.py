"""Ranked lexical search: the best documents for each of many query texts, exactly.

Documents become sparse integer vectors over the terms of the queries, scaled
by term weight, so that a score is the inner product with the query's term
counts.  Each task builds ball trees over blocks of its vectors.  No vector of
a ball scores above the query's product with the centre plus the query's
length times the radius.  Over many terms that bound is loose, so a ball also
has a radius for each single term: how far its vectors rise above the centre
there.  Balls are searched best first and skipped when the lower bound of the
two, rounded up, is below the scores already found; leaves are scored in
integers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.frames import stored, text_of, with_workers
from feedlens.session import new_run_dir

# Queries are taken in blocks of about so many bytes, which bounds what every task holds.
QUERY_BYTES = 1_000_000
TERMS_AT_ONCE = 500_000
LEAF = 32
# A tree has no more centres than fit into so many numbers.
CENTRE_NUMBERS = 4_000_000
# A to Z in lower case, and every ASCII character but letters and digits as a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all other than ASCII characters, with A to Z in lower case."""
    return text.translate(_LETTERS).split()


@dataclass
class Vectors:
    """Sparse rows: row i has ``values`` at ``terms`` from ``starts[i]`` to ``starts[i + 1]``, one at least."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[rows]
        starts = np.append(0, np.cumsum(sizes))
        place = np.repeat(self.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])
        return Vectors(starts, self.terms[place], self.values[place])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The inner product of every row with a dense vector, in the type of both."""
        return np.add.reduceat(self.values * weights[self.terms], self.starts[:-1])


class Best:
    """The ``top`` documents with the highest scores above 0 for one query; equal scores by id, null ids last."""

    def __init__(self, top: int):
        self.top = top
        self.found: list[tuple] = []

    def add(self, ids: list, scores: list[int]) -> None:
        self.found += [(-s, i is None, i) for i, s in zip(ids, scores, strict=True)]
        self.found.sort(key=lambda x: x[:2] if x[1] else x)
        del self.found[self.top:]

    @property
    def least(self) -> int:
        """The score that a further document needs."""
        return -self.found[-1][0] if len(self.found) == self.top else 1


class BallTree:
    """Halves of halves of the rows, split across the direction in which they lie farthest apart."""

    def __init__(self, rows: Vectors, width: int):
        self.order = np.arange(len(rows.starts) - 1)
        self.norms = np.add.reduceat(rows.values.astype(float) ** 2, rows.starts[:-1])
        leaf = max(LEAF, 2 * len(self.order) * width // CENTRE_NUMBERS)
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        centres: list[np.ndarray] = []
        radii: list[float] = []
        highest: list[np.ndarray] = []
        todo = [(0, len(self.order), -1)]
        while todo:
            low, high, parent = todo.pop()
            mine = self.order[low:high]
            some, norms = rows.take(mine), self.norms[mine]
            centre = np.bincount(some.terms, some.values, width) / len(mine)

            def distances(point: np.ndarray) -> np.ndarray:
                # Rounding errs by far less than the share of the lengths that is added here.
                length = float(point @ point)
                return np.sqrt(np.maximum(norms - 2 * some.times(point) + length, 0) + 1e-10 * (norms + length))

            away = distances(centre)
            self.spans.append((low, high))
            self.children.append(None)
            centres.append(centre)
            radii.append(float(away.max()))
            highest.append(np.zeros(width, np.int64))
            np.maximum.at(highest[-1], some.terms, some.values)
            if parent >= 0:
                self.children[parent] = (*(self.children[parent] or ()), len(self.spans) - 1)
            if high - low > leaf:
                ends = []
                for _ in range(2):
                    far = int(away.argmax())
                    part = slice(some.starts[far], some.starts[far + 1])
                    ends.append(np.bincount(some.terms[part], some.values[part], width))
                    away = distances(ends[-1])
                middle = (high - low) // 2
                self.order[low:high] = mine[np.argpartition(some.times(ends[1] - ends[0]), middle)]
                node = len(self.spans) - 1
                todo += [(low, low + middle, node), (low + middle, high, node)]
        self.centres, self.radii = np.array(centres), np.array(radii)
        # Centre plus radius for each term, which is a whole number.
        self.highest = np.array(highest)
        self.rows = rows.take(self.order)

    def search(self, terms: np.ndarray, counts: np.ndarray, ids: pa.Array, best: Best) -> None:
        """Adds to ``best`` what belongs there; ``ids`` are those of the rows as they were given."""
        bounds = self.centres[:, terms] @ counts + math.sqrt(float(counts @ counts)) * self.radii
        bounds = np.minimum(bounds, self.highest[:, terms] @ counts) * (1 + 1e-9) + 1
        query = np.zeros(self.centres.shape[1], np.int64)
        query[terms] = counts
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= best.least:
            node = heapq.heappop(heap)[1]
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            low, high = self.spans[node]
            a, b = self.rows.starts[low], self.rows.starts[high]
            scores = np.add.reduceat(self.rows.values[a:b] * query[self.rows.terms[a:b]], self.rows.starts[low:high] - a)
            good = scores >= best.least
            if good.any():
                best.add(ids.take(pa.array(self.order[low:high][good])).to_pylist(), scores[good].tolist())


def _term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) of every document that has a term; terms outside the vocabulary only count in ``n``."""
    rows = with_workers(docs).select("doc_id", text_of().cast("binary").alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("n", T.LongType()), T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("counts", T.ArrayType(T.LongType()))])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            kept, n, terms, counts = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                if words := terms_of(text.as_py()):
                    tally = Counter(words)
                    held = list(known.keys() & tally.keys())
                    kept.append(row)
                    n.append(len(words))
                    terms.append(np.array([known[t] for t in held], np.int32))
                    counts.append(np.array([tally[t] for t in held], np.int64))
            offsets = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(kept, pa.int64())), pa.array(n, pa.int64()),
                pa.ListArray.from_arrays(offsets, np.concatenate([*terms, np.zeros(0, np.int32)])),
                pa.ListArray.from_arrays(offsets, np.concatenate([*counts, np.zeros(0, np.int64)]))], names=schema.names)

    return rows.mapInArrow(run, schema)


def _search_block(docs: DataFrame, queries: list[Counter], top: int) -> DataFrame:
    """(query, doc_id, score): each query's best documents of every task, queries by their place in the list."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for q in queries for t in q}))}
    vectors = stored(_term_vectors(docs, vocabulary))
    documents, words = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)
    coded = [(np.array([vocabulary[t] for t in q], np.int64), np.array(list(q.values()), np.int64)) for q in queries]
    shared = docs.sparkSession.sparkContext.broadcast((weights, coded))
    schema = T.StructType([T.StructField("query", T.IntegerType()), vectors.schema["doc_id"], T.StructField("score", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, asked = shared.value
        best = [Best(top) for _ in asked]
        kind = pa.null()
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch.column(2)), 0))
            ids, kind = batch.column(0), batch.column(0).type
            sizes = batch.column(2).value_lengths().to_numpy().astype(np.int64)
            length = np.repeat(100 - 25 + 25 * batch.column(1).to_numpy() * documents // words, sizes)
            terms, counts = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            values = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length))
            rows = Vectors(np.append(0, np.cumsum(sizes)), terms, values)
            part = np.cumsum(sizes) // TERMS_AT_ONCE
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            for low, high in zip(starts.tolist(), [*starts[1:].tolist(), len(sizes)], strict=False):
                tree = BallTree(rows.take(np.arange(low, high)), len(weight))
                for (wanted, times), b in zip(asked, best, strict=True):
                    if len(wanted):
                        tree.search(wanted, times, ids.slice(low, high - low), b)
        found = [(query, doc, -score) for query, b in enumerate(best) for score, _, doc in b.found]
        if found:
            query, doc, score = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc, kind), pa.array(score, pa.int64())], names=schema.names)

    return vectors.mapInArrow(run, schema)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest scores above 0 for the text of each item.

    A term's weight w is 1000 ln((2 N + 2) / (2 df + 1)) rounded down, N being the documents with a term
    and df those with this one.  A document of n terms scores w 10^9 tf / (1000 tf + 12 m) for each term of the item,
    repeats included, where m is 75 + 25 n over the mean n; all divisions round down.

    Null texts and texts without a term match nothing.  Equal scores are ranked by doc_id, null ids last.
    Repeated documents are ranked each for itself; an item that repeats with the same text is ranked once.
    Texts may have any length.  Empty tables give an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    text = text_of().cast("binary")
    asked = stored(items.select("item_id", text.alias("text")).distinct())
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks, out = size // QUERY_BYTES + 1, new_run_dir(spark, "ranking")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                      T.StructType([T.StructField("query", T.IntegerType()), asked.schema["item_id"]]))
        found = _search_block(docs, [Counter(terms_of(bytes(r["text"]))) for r in rows], top)
        (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).join(F.broadcast(names), "query")
         .select("item_id", "rank", "doc_id", "score").write.parquet(f"{out}/{block}"))
    return spark.read.parquet(*(f"{out}/{block}" for block in range(blocks)))
