"""Licence notices in texts, recognised by how much a known notice helps to compress them.

Blocks of words around any mention of a licence are compressed with each known
notice as a raw dictionary.  The notices that save most are the winners of a
block; only they are compared with it word by word, and one is reported when
nothing but words without weight differs.  Words are compared in one spelling
("GPLv3" reads "GNU General Public License 3"), so line ends, punctuation,
comment marks and usual short forms don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import with_workers

# Usual notices by SPDX licence identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "Released under the Unlicense."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache 2.0 License."),
    *((name, wording.format(kind, version)) for name, kind, version in (
        ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.0", "Lesser General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))
      for wording in (
        "This work is licensed under the GNU {0} Public License, version {1}.",
        "under the terms of the GNU {0} Public License as published by the Free Software Foundation, either version {1} of the License",
        "under the terms of version {1} of the GNU {0} Public License as published by the Free Software Foundation")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    *((f"CC-{kind}-4.0", wording.format(kind)) for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for wording in (
        "Licensed under CC {0} 4.0.", "This work is licensed under a Creative Commons {0} 4.0 International License.")),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
)
TAGS = tuple((name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in NOTICES))
# Other spellings of a word; an empty one doesn't count at all.
SPELLINGS = {
    "licence": "license", "gpl": "gnu general public license", "lgpl": "gnu lesser general public license",
    "agpl": "gnu affero general public license", "mpl": "mozilla public license", "epl": "eclipse public license",
    "creative": "cc", "commons": "", "attribution": "by", "sharealike": "sa", "noncommercial": "nc", "noderivatives": "nd",
    "noderivs": "nd", "v": "", "version": "", "two": "2", "three": "3",
    # Comment marks that look like words.
    "c": "", "dnl": "", "rem": "", "br": "",
}
HINTS = re.compile(r"licen|permission|domain|redistribution|gpl|\b(?:cc0?|creative)\b")
# A notice needs one of these words or beginnings of words.
NAMING = re.compile("licen|permission|domain|redistribution|cc")
# Words that may be missing or added, as long as they name no licence.
LOOSE = frozenset("this work is the a an of under to into released licensed license source code form subject terms either "
                  "public domain made available international spdx identifier".split())
# Words before and after a mention: enough for a short notice, then for the longest.
REACHES = (9, 24)
# Notices within this many bytes of the best saving are winners too: versions of one licence differ by a digit, and
# blocks of two or three words hardly shrink at all.
MARGIN = 4
_WORDS = re.compile(r"[^\W_]+(?:\.\d+)*")
_VERSION = re.compile(r"([al]?gpl)?v?(\d+(?:\.\d+)*)")
_SCHEMA = "array<struct<start:int,end:int,license:string,saved:double,differences:string>>"


def spelled(word: str) -> list[str]:
    """The words that ``word`` stands for, in lower case and one spelling."""
    word = word.lower()
    version = _VERSION.fullmatch(word)
    if version:
        return [*SPELLINGS.get(version[1], "").split(), version[2].removesuffix(".0")]
    return SPELLINGS.get(word, word).split()


def joined(words: list[str]) -> bytes:
    """The words with a space before and after each, as UTF-8."""
    return f" {' '.join(words)} ".encode("utf-8", "surrogatepass")


@dataclass
class Match:
    """Where a notice stands in a block: first word, word after the last, shared words, and missing or added ones."""

    first: int
    end: int
    shared: int
    differences: tuple[str, ...]


class Notice:
    """A known notice: its words, and a compressor that knows them."""

    def __init__(self, name: str, text: str):
        self.name, self.words = name, [s for w in _WORDS.findall(text) for s in spelled(w)]
        self.telling = {w for w in self.words if w not in LOOSE}
        self.given = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            joined(self.words), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def compare(self, block: list[str]) -> Match | None:
        """The place in ``block`` that differs least, if only loose words differ there and some word names a licence."""
        if not self.telling.issubset(block):
            return None
        # best[i]: the match of the notice's first i words that ends right before the current word of the block.
        best: list[Match | None] = [None] * (len(self.words) + 1)
        found: list[Match] = []
        for at, word in enumerate(block):
            now: list[Match | None] = [None] * len(best)
            skipped: tuple[str, ...] | None = ()
            for i, w in enumerate(self.words):
                if w == word:
                    before = [Match(at, at, 0, skipped)] if skipped is not None else []
                    missing: tuple[str, ...] | None = ()
                    for j in range(i, 0, -1):
                        if best[j]:
                            before.append(Match(best[j].first, at, best[j].shared, best[j].differences + missing))
                        if self.words[j - 1] not in LOOSE:
                            break
                        missing = ("-" + self.words[j - 1], *missing)
                    if before:
                        m = max(before, key=lambda m: (m.shared, -len(m.differences)))
                        now[i + 1] = Match(m.first, at + 1, m.shared + 1, m.differences)
                        if not any(x not in LOOSE for x in self.words[i + 1:]):
                            rest = tuple("-" + x for x in self.words[i + 1:])
                            found.append(Match(m.first, at + 1, m.shared + 1, m.differences + rest))
                if skipped is not None:
                    skipped = (*skipped, "-" + w) if w in LOOSE else None
            if word in LOOSE:
                for i, m in enumerate(best):
                    if m and not now[i]:
                        now[i] = Match(m.first, at + 1, m.shared, (*m.differences, "+" + word))
            best = now
        named = [m for m in found if len(m.differences) <= 2 * m.shared and any(NAMING.match(w) for w in block[m.first:m.end])]
        return max(named, key=lambda m: (m.shared - len(m.differences), -m.first), default=None)


class LicenseScanner:
    """Compressors for all known notices."""

    def __init__(self):
        self.alone = zstandard.ZstdCompressor(level=3)
        self.notices = [Notice(name, text) for name, text in NOTICES + TAGS]

    def ranked(self, block: list[str]) -> list[tuple[int, int]]:
        """Bytes that each notice saves when it is given to compress ``block``, with its number, most first."""
        raw = joined(block)
        size = len(self.alone.compress(raw))
        return sorted(((size - len(n.given.compress(raw)), i) for i, n in enumerate(self.notices)), key=lambda x: (-x[0], x[1]))

    def winner(self, block: list[str]) -> tuple[Match, dict] | None:
        """The notice that helps most to compress ``block``, if its wording is confirmed there."""
        there = set(block)
        if not any(n.telling <= there for n in self.notices):
            return None
        ranking = self.ranked(block)
        close = [(saved, i, self.notices[i].compare(block)) for saved, i in ranking if saved >= ranking[0][0] - MARGIN]
        saved, i, match = max((x for x in close if x[2]), key=lambda x: (x[2].shared - len(x[2].differences), x[0]), default=(0, 0, None))
        return match and (match, {"license": self.notices[i].name, "saved": round(saved / len(joined(block)), 4),
                                  "differences": " ".join(match.differences)})

    def scan(self, text: str | None) -> list[dict]:
        """Notices of a whole text with their lines' positions in code points; null counts as empty."""
        if not text or not HINTS.search(text.lower()):
            return []
        places, words, hints = [], [], []
        for m in _WORDS.finditer(text):
            if HINTS.search(m.group().lower()):
                hints.append(len(words))
            for word in spelled(m.group()):
                places.append(m)
                words.append(word)
        closed = text + "\n"
        return [{"start": text.rfind("\n", 0, places[first].start()) + 1, "end": closed.index("\n", places[end - 1].end()), **notice}
                for first, end, notice in self._notices(words, hints)]

    def _notices(self, words: list[str], hints: list[int]) -> Iterator[tuple[int, int, dict]]:
        """First word, word after the last, and description of every notice, from left to right; none overlap."""
        done = 0
        for hint in hints:
            if hint < done:
                continue
            for reach in REACHES:
                found = sorted(self._inside(words, max(done, hint - reach), hint + reach), key=lambda x: x[0])
                if found:
                    yield from found
                    done = found[-1][1]
                    break

    def _inside(self, words: list[str], a: int, b: int) -> Iterator[tuple[int, int, dict]]:
        """The winner of the block from ``a`` to ``b``, then those of what is left before and after it."""
        block = words[a:b]
        won = self.winner(block) if any(NAMING.match(w) for w in block) else None
        if won:
            match, notice = won
            yield a + match.first, a + match.end, notice
            yield from self._inside(words, a, a + match.first)
            yield from self._inside(words, a + match.end, b)


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, license, saved, differences): one row for each notice found.

    ``start`` and ``end`` are the notice's line or lines in code points,
    ``saved`` is the share of its block's bytes that the notice saves, and
    ``differences`` lists missing (-) and added (+) words.  Texts that are null
    or name no licence give no row, and very long ones are read whole, block by
    block.  Repeated rows give repeated results; other columns are ignored.
    """
    @F.pandas_udf(_SCHEMA)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = LicenseScanner()
        for texts in batches:
            yield pd.Series([scanner.scan(t) for t in texts])

    return with_workers(docs).select("doc_id", F.explode(scanned("text")).alias("n")).select("doc_id", "n.*")
