"""Documents that hold benchmark items, word for word or with a few edits.

An item may differ by a number of edits in proportion to its length.  Cut into
one piece more than that, at least one piece is in the document unchanged.
One pass over a text finds all pieces; where one is found, Myers' bit-parallel
edit distance decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import stored, unused_name, with_workers
from feedlens.session import new_run_dir

EDIT_RATE = 0.08
LEAST_PIECE = 12
# Shorter items also stand in texts that have nothing to do with them, so no document is dropped for them.
LEAST_DROPPED = 24
# Characters of benchmark text that one pass looks for; larger benchmarks take several passes.
BLOCK_CHARS = 8_000_000
_MATCHES = "array<struct<item_id:long,edits:int>>"
_GAPS = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower-case letters and digits, with one space for everything between them."""
    return _GAPS.sub(" ", (text or "").lower()).strip()


def least_edits(item: str, text: str) -> int:
    """Least edit distance between ``item`` and any part of ``text`` (Myers 1999)."""
    full, last = (1 << len(item)) - 1, 1 << max(0, len(item) - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score, best = full, 0, len(item), len(item)
    for c in text:
        equal = where.get(c, 0)
        level = equal | down
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | full & ~(across | up), up & across
        score += bool(more & last) - bool(less & last)
        best = min(best, score)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | full & ~(level | more), more & level
    return best


class Benchmark:
    """Items to look for, as an automaton over their pieces."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float, least_piece: int, least_item: int = 1):
        self.items, self.automaton = [], ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            text = plain(text)
            if len(text) < least_item:
                continue
            budget = max(0, min(int(edit_rate * len(text)), len(text) // least_piece - 1))
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((len(self.items), end))
            self.items.append((item_id, text, budget))
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def found(self, text: str | None) -> list[tuple[int, int]]:
        """(item_id, edits) of every item in the text."""
        text = plain(text)
        if not self.items or not text:
            return []
        starts: dict[int, set[int]] = {}
        for at, places in self.automaton.iter(text):
            for item, end in places:
                starts.setdefault(item, set()).add(at + 1 - end)
        out = []
        for item, offsets in starts.items():
            item_id, wording, budget = self.items[item]
            best = budget + 1
            if budget == 0 or wording in text:
                # Whole words only, so that a short item isn't found inside a longer word.
                best = 0 if f" {wording} " in f" {text} " or budget else 1
            else:
                # Overlapping places are searched together, so repeated pieces cost no more than the text is long.
                stretches: list[list[int]] = []
                for start in sorted(offsets):
                    low, high = max(0, start - budget), start + len(wording) + budget
                    if stretches and low <= stretches[-1][1]:
                        stretches[-1][1] = high
                    else:
                        stretches.append([low, high])
                best = min(best, *(least_edits(wording, text[low:high]) for low, high in stretches))
            if best <= budget:
                out.append((item_id, best))
        return sorted(out)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``BLOCK_CHARS``, of which one at a time is in memory."""
    items = stored(benchmark.select("item_id", "text").filter("text is not null"))
    blocks = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // BLOCK_CHARS + 1
    for block in range(blocks):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]


def block_matches(block: list[tuple[int, str]], text: Column, edit_rate: float = EDIT_RATE, least_piece: int = LEAST_PIECE,
                  least_item: int = 1) -> Column:
    """Array of item_id and edits for a text column, given some items (item_id, text).

    Case, punctuation and white space don't count.  Items with fewer than
    ``least_item`` characters match nothing; short items allow fewer edits, so
    that no piece is shorter than ``least_piece``.  Null texts match nothing.
    """
    @F.pandas_udf(_MATCHES)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        items = Benchmark(block, edit_rate, least_piece, least_item)
        for texts in batches:
            yield pd.Series([[{"item_id": i, "edits": e} for i, e in items.found(t)] for t in texts])

    return found(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """(doc_id, item_id, edits) for every benchmark item in every document.

    Very short items match wherever they stand as whole words.  Texts may have
    any length.  Repeated rows of either table give repeated matches; an empty
    table gives none; other columns are ignored.
    """
    spark, out = docs.sparkSession, new_run_dir(docs.sparkSession, "leaks")
    number = -1
    for number, block in enumerate(_blocks(benchmark)):
        matches = F.explode(block_matches(block, F.col("text"), edit_rate)).alias("m")
        with_workers(docs).select("doc_id", matches).select("doc_id", "m.item_id", "m.edits").write.parquet(f"{out}/{number}")
    return spark.read.parquet(*(f"{out}/{i}" for i in range(number + 1)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """``docs`` with all its columns, without the documents that hold a benchmark item.

    Items with fewer than ``LEAST_DROPPED`` letters and digits drop nothing.
    """
    found, kept = unused_name(docs, "benchmark_items"), with_workers(docs)
    for number, block in enumerate(_blocks(benchmark)):
        kept = stored(kept) if number else kept
        matches = block_matches(block, F.col("text"), edit_rate, least_item=LEAST_DROPPED)
        kept = kept.withColumn(found, matches).filter(F.size(found) == 0).drop(found)
    return kept
