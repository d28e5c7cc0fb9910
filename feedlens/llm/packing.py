"""Training sequences of a fixed length, filled so that each costs about the same to attend over.

Within a sequence every document attends to itself only, so a piece of n
tokens costs a linear part plus n squared.  Documents are taken by falling
length, and each goes to the cheapest sequence with room for it.  Where none
has room for all of it, it is cut.  The sequences' lengths add up to the tokens there are,
so none needs padding: all are full but a few, whose lengths are powers of two.

Documents are packed in groups of bounded size, each inside the task that reads them.
Texts never move between tasks, and a lost task is simply run again.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from feedlens.llm.frames import text_of, with_workers

CAPACITY = 2048
# The linear layers of a model cost as much for one token as attention does over so many.
LINEAR_TOKENS = 6144
TOKENS_AT_ONCE = 4_000_000
DOCUMENTS_AT_ONCE = 50_000
BYTES_AT_ONCE = 4_000_000
CACHED_WORDS = 1_000_000
WORDS_AT_ONCE = 20_000


class WordEncoder:
    """Encodes texts as a tokenizer does that drops white space, each distinct word once."""

    def __init__(self, rules: str):
        self.tokenizer = Tokenizer.from_str(rules)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each."""
        # Marks after a word's last letter are a token of their own anyway; set apart, they leave fewer distinct words.
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"(\pL)([.,;:!?#*$%&]+)(\s|$)", r"\1 \2\3"))
        coded = words.flatten().dictionary_encode()
        found = coded.dictionary
        distinct = pc.if_else(pc.string_is_ascii(found), pc.ascii_lower(found), found).to_pylist()
        new = list(set(distinct) - self.known.keys())
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, list(set(distinct))
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at:at + WORDS_AT_ONCE]
            self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(
                some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True))
        parts = [self.known[w] for w in distinct]
        sizes = np.array([len(p) // 4 for p in parts], np.int64)
        codes = coded.indices.to_numpy()
        taken = sizes[codes]
        ends = np.cumsum(taken)
        # Place of every id in the distinct words' ids: where its word's begin, plus its place in the word.
        place = np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - taken), taken) + np.arange(taken.sum())
        borders = np.append(0, ends)[np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))]
        return np.frombuffer(b"".join(parts), np.uint32)[place], np.diff(borders)


@cache
def worker_encoder(rules: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, which so share the words they know."""
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(rules)


def sequence_lengths(tokens: int, capacity: int = CAPACITY) -> np.ndarray:
    """Lengths that add up to ``tokens``: ``capacity`` as often as it fits, then falling powers of two."""
    rest = tokens % capacity
    return np.array([capacity] * (tokens // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1], np.int64)


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece, for documents of the given lengths."""
    room = sequence_lengths(int(lengths.sum()), capacity)
    filled, cost = np.zeros(len(room), np.int64), np.zeros(len(room))
    for doc in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[doc])
        while left:
            fits = room >= min(left, capacity)
            to = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            n = min(left, int(room[to]))
            yield doc, start, n, to, int(filled[to])
            room[to] -= n
            filled[to] += n
            cost[to] += n * (LINEAR_TOKENS + n)
            start, left = start + n, left - n


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, start, ids, doc_tokens, sequence_id, offset): the pieces of all documents and their places in sequences.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit numbers.  ``start`` counts the
    document's ids before the piece and ``doc_tokens`` all of them, ``end_id`` at the end included.
    Sequences have ``capacity`` tokens, or fewer if that is a power of two, and no gaps.

    Null texts count as empty; a document without text is its ``end_id`` alone.  Texts may have any
    length.  Repeated rows are packed each time, and equal lengths in the order read.  An empty table gives an empty
    result; other columns are ignored.  ``docs`` should come from stored files, so that a repeated task reads the same rows.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        rules = f.read()
    rows = with_workers(docs).select("doc_id", text_of().alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()),
                           *[T.StructField(n, T.LongType()) for n in ("doc_tokens", "sequence_id", "offset")]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(rules)
        first_sequence = TaskContext.get().partitionId() << 40
        names: list[pa.Array] = []
        waiting: list[np.ndarray] = []
        tokens = 0

        def packed() -> pa.RecordBatch:
            nonlocal first_sequence, tokens
            lengths = np.array([len(w) for w in waiting], np.int64)
            doc, start, length, sequence, offset = np.array(list(pack(lengths, capacity)), np.int64).T
            ids = [waiting[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length, strict=True)]
            batch = pa.RecordBatch.from_arrays([
                pa.concat_arrays(names).take(pa.array(doc)), pa.array(start), pa.array(ids, pa.binary()), pa.array(lengths[doc]),
                pa.array(sequence + first_sequence), pa.array(offset)], names=schema.names)
            first_sequence += int(sequence.max()) + 1
            names.clear()
            waiting.clear()
            tokens = 0
            return batch

        for batch in batches:
            part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64)) // BYTES_AT_ONCE
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            for at, n in zip(starts.tolist(), np.diff(starts, append=batch.num_rows).tolist(), strict=True):
                ids, lengths = encoder.encode(batch.column(1).slice(at, n))
                names.append(batch.column(0).slice(at, n))
                waiting += [np.append(x, np.uint32(end_id)).astype("<u4") for x in np.split(ids, np.cumsum(lengths)[:-1])]
                tokens += len(ids) + n
                if tokens >= TOKENS_AT_ONCE or len(waiting) >= DOCUMENTS_AT_ONCE:
                    yield packed()
        if waiting:
            yield packed()

    return rows.mapInArrow(run, schema)
