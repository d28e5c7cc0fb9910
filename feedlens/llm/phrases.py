"""Collocations: phrases whose words occur together more often than apart, by language.

Texts are parsed into overlapping chunks that begin at trigger words, which a
hash of the word picks.  Equal passages fall into equal chunks wherever they
stand, so the corpus becomes a dictionary of distinct chunks with the number
of their uses.  Phrases are counted inside distinct chunks only, each times
its chunk's uses.  A chunk ends with the first words of the next one, in which
no phrase begins, so a phrase across the border is counted once.

The dictionary is read twice.  First words are counted, and pairs of words by
hash.  No phrase is frequent unless all its pairs are, so a bitmap of the
frequent pairs' hashes then spares most phrases.  The bitmap has a fixed size;
where it fills up or hashes collide, more phrases are counted in vain, but
none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.frames import stored, text_of, with_workers
from feedlens.session import new_run_dir
from feedlens.sources.sinks import write_table

LONGEST = 4
# One word in so many begins a new chunk; after so many words without one, a chunk is cut all the same.
TRIGGER_EVERY = 16
LONGEST_CHUNK = 4096
BYTES_AT_ONCE = 4_000_000
PAIR_BITS = 26
# Spark gathers bitmaps in parts of so many bits.
BITMAP_PART = 32768
# A to Z in lower case, tabs as spaces, and every character that ends a piece as a full stop, which no word holds.
_LETTERS = bytes(range(256)).lower().translate(bytes.maketrans(b"\t,;:!?\n\x0b\x0c\r", b" " + b"." * 9))


@dataclass
class Words:
    """The words of several texts one after another, with a full stop as a word of its own after pieces and texts."""

    text: bytes           # all words, with one space between them
    starts: np.ndarray    # place of each word in ``text``, and the place after the last
    distinct: pa.Array
    codes: np.ndarray     # place of each word in ``distinct``
    stops: np.ndarray     # whether a word is a full stop
    lasts: np.ndarray     # the last word of each text, a full stop
    row: np.ndarray       # the text that holds each word

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        """``texts`` have one space between words and around full stops."""
        text = b" . ".join(texts) + b" ."
        words = pc.split_pattern(pa.array([text], pa.large_binary()), b" ").flatten()
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy()
        lasts = np.cumsum([t.count(b" ") + 2 for t in texts]) - 1
        return cls(text, np.concatenate([[0], np.cumsum(pc.binary_length(words).to_numpy() + 1)]), coded.dictionary, codes,
                   codes == codes[-1], lasts, np.repeat(np.arange(len(texts)), np.diff(lasts, prepend=-1)))

    def hashes(self, function: Callable[[bytes], int]) -> np.ndarray:
        return np.array(list(map(function, self.distinct.to_pylist())), np.uint64)[self.codes]

    def between(self, first: np.ndarray, after: np.ndarray) -> pa.Array:
        """The words from ``first`` to before ``after``."""
        return pa.array([self.text[i:j] for i, j in zip(self.starts[first].tolist(), (self.starts[after] - 1).tolist(), strict=True)],
                        pa.binary())


def _parts(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows that hold about ``BYTES_AT_ONCE`` each."""
    part = np.cumsum(sizes) // BYTES_AT_ONCE
    firsts = np.flatnonzero(np.diff(part, prepend=-1))
    yield from zip(firsts.tolist(), np.diff(firsts, append=len(sizes)).tolist(), strict=True)


def parse(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The chunks of ``texts``: their text's number, their words, and how many of the last words belong to the next chunk."""
    w = Words.of([b" ".join(t.translate(_LETTERS).replace(b".", b" . ").split()) or b"." for t in texts])
    begins = (w.hashes(crc32) % np.uint64(TRIGGER_EVERY) == 0) & ~w.stops
    place = np.arange(len(begins)) - np.append(0, w.lasts + 1)[w.row]
    first = np.flatnonzero(begins & (place > 0) | (place % LONGEST_CHUNK == 0))
    after = np.append(first[1:], len(begins))
    after -= w.stops[after - 1]
    # Texts end with a full stop, so looking up to three words ahead stays within the words.
    ahead, shared = ~w.stops[after - 1], np.zeros(len(after), np.int64)
    for i in range(LONGEST - 1):
        ahead = ahead & ~w.stops[np.minimum(after + i, len(begins) - 1)]
        shared += ahead
    full = after > first
    return w.row[first][full], w.between(first[full], (after + shared)[full]), shared[full]


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """(lang, chunk, shared, uses) for every distinct chunk of the texts of a language."""
    texts = with_workers(docs).select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                                      text_of().cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, length in _parts(pc.binary_length(batch.column(1)).to_numpy()):
                langs, some = batch.slice(at, length).columns
                row, chunks, shared = parse(some.to_pylist())
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(row)), chunks, pa.array(shared, pa.int32())],
                                                 names=["lang", "chunk", "shared"])

    return (texts.mapInArrow(run, "lang string, chunk binary, shared int")
            .groupBy("lang", "chunk", "shared").agg(F.count("*").alias("uses")))


@dataclass
class Pairs:
    """The words of many chunks, with the places where phrases may begin."""

    words: Words
    langs: pa.Array
    uses: np.ndarray     # of each word's chunk
    begins: np.ndarray   # neither full stops nor words that belong to the next chunk
    paired: np.ndarray   # whether another word of the same piece follows
    hashes: np.ndarray   # of language, word and next word

    @classmethod
    def of(cls, langs: pa.Array, chunks: pa.Array, shared: pa.Array, uses: pa.Array) -> Pairs:
        w, n = Words.of(chunks.to_pylist()), shared.to_numpy()
        begins = ~w.stops
        for back in range(1, LONGEST):
            begins[w.lasts[n >= back] - back] = False
        paired = ~w.stops
        paired[:-1] &= ~w.stops[1:]
        names, words = langs.dictionary_encode(), w.hashes(xxhash.xxh3_64_intdigest)
        lang = np.array(list(map(xxhash.xxh3_64_intdigest, names.dictionary.to_pylist())), np.uint64)[names.indices.to_numpy()]
        hashes = (words * np.uint64(0x9E3779B97F4A7C15) ^ lang[w.row]) * np.uint64(0xBF58476D1CE4E5B9)
        hashes[:-1] += words[1:]
        return cls(w, names, uses.to_numpy()[w.row], begins, paired, hashes * np.uint64(0x94D049BB133111EB))


def _each_part(dictionary: DataFrame, found: Callable[[Pairs], list[pa.Array]], schema: str) -> DataFrame:
    """``found`` of the dictionary's chunks, many at once, as rows of ``schema``."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, length in _parts(pc.binary_length(batch.column(1)).to_numpy()):
                yield pa.RecordBatch.from_arrays(found(Pairs.of(*batch.slice(at, length).columns)), names=names)

    return dictionary.select("lang", "chunk", "shared", "uses").mapInArrow(run, schema)


def _pair_hashes(p: Pairs) -> list[pa.Array]:
    at = p.begins & p.paired
    return [pa.array(p.hashes[at].view(np.int64)), pa.array(p.uses[at])]


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """``2 ** PAIR_BITS`` bits as bytes, set where the first bits of a pair's hash point."""
    place = F.shiftrightunsigned("pair", 64 - PAIR_BITS)
    bits = np.zeros((2 ** PAIR_BITS // BITMAP_PART, BITMAP_PART // 8), np.uint8)
    for part, some in (pairs.groupBy(F.shiftright(place, BITMAP_PART.bit_length() - 1))
                       .agg(F.bitmap_construct_agg(place.bitwiseAND(BITMAP_PART - 1))).collect()):
        bits[part] = np.frombuffer(some, np.uint8)
    return bits.ravel()


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, words, phrase, n) for every phrase of up to ``LONGEST`` words that occurs at least ``least`` times.

    One more row for each language, with 0 words, counts all its words.
    """
    spark = docs.sparkSession
    dictionary = write_table(chunk_dictionary(docs), f"{new_run_dir(spark, 'phrases')}/chunks")
    pairs = _each_part(dictionary, _pair_hashes, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    shared_bits = spark.sparkContext.broadcast(_bitmap(pairs.filter(F.col("n") >= least)))

    def openings(p: Pairs) -> list[pa.Array]:
        """The phrase of up to ``LONGEST`` words from every place where a frequent pair begins, and all single words, summed."""
        bits, place, w = shared_bits.value, p.hashes >> np.uint64(64 - PAIR_BITS), p.words
        frequent = p.paired & (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        after, on = np.arange(1, len(frequent) + 1), frequent.copy()
        for ahead in range(1, LONGEST):
            after += on
            on[:-ahead] &= frequent[ahead:]
            on[-ahead:] = False
        at = np.flatnonzero(p.begins & frequent)
        lang = p.langs.indices.to_numpy()[w.row]
        words, which = np.unique(lang[p.begins] * np.int64(len(w.distinct)) + w.codes[p.begins], return_inverse=True)
        n = np.zeros(len(words), np.int64)
        np.add.at(n, which, p.uses[p.begins])
        of, word = np.divmod(words, len(w.distinct))
        return [p.langs.dictionary.take(pa.array(np.concatenate([lang[at], of]))),
                pa.concat_arrays([w.between(at, after[at]), w.distinct.take(pa.array(word)).cast(pa.binary())]),
                pa.array(np.concatenate([p.uses[at], n]))]

    # Cutting off the last word level by level, with a sum each time, gives the counts of shorter phrases, down to pairs.
    # Single words then sum up to all words of a language.  Rows with 0 words are still being cut; others only pass on.
    keys = ("lang", "words", "phrase")
    level = _each_part(dictionary, openings, "lang string, phrase binary, n long").select(
        "lang", F.lit(0).alias("words"), F.col("phrase").cast("string").alias("phrase"), "n")
    for length in range(LONGEST, 0, -1):
        summed = level.groupBy(*keys).agg(F.sum("n").alias("n"))
        open_, cut = F.col("words") == 0, F.substring_index("phrase", " ", length - 1)
        full = open_ & (cut != F.col("phrase"))
        passed = F.struct("words", F.when(open_, cut).otherwise(F.col("phrase")).alias("phrase"))
        finished = F.struct(F.lit(length).alias("words"), "phrase")
        rows = (F.when(full & (F.col("n") >= least), F.array(finished) if length == 2 else F.array(passed, finished))
                .when(~full | F.lit(length != 2), F.array(passed)))
        level = summed.select("lang", "n", F.explode(rows).alias("row")).select("lang", "row.words", "row.phrase", "n")
    return level.groupBy(*keys).agg(F.sum("n").alias("n"))


def mine_phrases(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase has two to four words between punctuation marks and occurs ``a``
    times, ``least`` or more.  Cut in two, its parts occur ``l`` and ``r``
    times; the score is 2,000,000 a / (l + r), rounded down, for the cut
    where that is lowest.  A phrase is left out if a longer one that holds it
    occurs at least ``covered`` % as often.  ``n`` counts the words of the language.

    Null texts count as empty and documents without a language as ``und``.
    Repeated rows count each time.  Equal scores are ordered by ``a``, then by phrase.
    Texts may have any length.  An empty table gives an empty result; other columns are ignored.
    """
    known = stored(phrase_counts(docs, least))
    words = F.split("phrase", " ")

    def part(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    counts = known.filter("words > 0")
    candidates = known.filter("words > 1")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = (candidates.filter("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
             .groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer")))
    hidden = F.expr(f"cast(100 as decimal(3,0)) * cast(longer as decimal(19,0)) >= cast({int(covered)} as decimal(9,0)) * cast(a as decimal(19,0))")
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | ~hidden)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = known.filter("words = 0").select("lang", F.col("n"))
    return (kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
