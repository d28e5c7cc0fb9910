"""Language of a text by unigram models over the pieces of a public vocabulary.

A word's probability in a language is summed over all ways to cut the word
into pieces, so no single segmentation has to be right.  Words are scored
once per worker and looked up after that.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import bounded_sample, with_workers

DOCS_PER_LANGUAGE = 5_000
UNDETERMINED = "und"
SMOOTHING = 0.5
CACHED_WORDS = 400_000
# Longer words are scored one by one, as their plain products would become too small for a float.
PLAIN_LENGTH = 30
LETTERS_AT_ONCE = 10_000
_WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_MARK = "▁"
_BASE = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[str]:
    """The runs of letters of a text, with their marks, in lower case."""
    return _WORDS.findall((text or "").lower())


def _pieces(model_path: str) -> tuple[sentencepiece.SentencePieceProcessor, dict[str, int]]:
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return model, {model.id_to_piece(i): i for i in range(model.get_piece_size())
                   if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


@dataclass
class LanguageModel:
    """Log-probabilities of pieces by language; the last row is for characters outside the vocabulary."""

    languages: list[str]
    pieces: dict[str, int]
    logs: np.ndarray

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)
        self.shares = np.exp(self.logs)
        # Pieces are looked up by a 64-bit polynomial of their characters.
        codes = {sum(ord(c) * pow(_BASE, i, 2**64) for i, c in enumerate(reversed(p))) % 2**64: i for p, i in self.pieces.items()}
        self.codes = np.array(sorted(codes) or [0], np.uint64)
        self.ids = np.array([codes.get(int(c), -1) for c in self.codes])
        self.known: dict[str, int] = {}
        self.table = np.empty((0, len(self.languages)))

    def word_logs(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language over all its segmentations (forward algorithm)."""
        out = np.zeros((len(words), len(self.languages)))
        order = sorted((i for i in range(len(words)) if len(words[i]) < PLAIN_LENGTH), key=lambda i: len(words[i]))
        for i, word in enumerate(words):
            if len(word) >= PLAIN_LENGTH:
                out[i] = self._long_word_logs(word)
        at = 0
        while at < len(order):
            # Words of like length share a table of forward sums of bounded size.
            size = max(1, min(20_000, 2_000_000 // (len(words[order[at]]) + 8)))
            some, at = order[at:at + size], at + size
            width = len(words[some[-1]]) + 1
            letters = np.array([_MARK + words[i] for i in some], f"<U{width}").view(np.uint32).reshape(len(some), width)
            forward = np.zeros((width + 1, len(some), len(self.languages)))
            forward[0] = 1.0
            for end in range(1, width + 1):
                code, power = np.zeros(len(some), np.uint64), np.uint64(1)
                for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                    code += letters[:, start] * power
                    power = np.uint64(int(power) * _BASE % 2**64)
                    ids = self._ids(code)
                    rows = np.flatnonzero(ids >= 0) if end - start > 1 else slice(None)
                    forward[end, rows] += forward[start, rows] * self.shares[ids[rows]]
            out[some] = np.log(forward[[len(words[i]) + 1 for i in some], np.arange(len(some))])
        return out

    def _ids(self, codes: np.ndarray) -> np.ndarray:
        """Rows of the pieces with these codes, -1 for others."""
        place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[place] == codes, self.ids[place], -1)

    def _long_word_logs(self, word: str) -> np.ndarray:
        """As ``word_logs`` for one word of any length: only the last few sums are kept, and scaled before they get too small."""
        letters = np.array([_MARK + word]).view(np.uint32).astype(np.uint64)
        # Newest first: the sums up to each of the last places.
        last, log = np.zeros((self.longest, len(self.languages))), np.zeros(len(self.languages))
        last[0] = 1.0
        for low in range(0, len(letters), LETTERS_AT_ONCE):
            ends = np.arange(low, min(low + LETTERS_AT_ONCE, len(letters)))
            shares = np.zeros((len(ends), *last.shape))
            code, power = np.zeros(len(ends), np.uint64), np.uint64(1)
            for back in range(self.longest):
                code += letters[np.maximum(ends - back, 0)] * power
                power = np.uint64(int(power) * _BASE % 2**64)
                ids = self._ids(code)
                fits = (ends >= back) & ((ids >= 0) | (back == 0))
                shares[fits, back] = self.shares[ids[fits]]
            for share in shares:
                new = np.einsum("ij,ij->j", last, share)
                last[1:] = last[:-1]
                last[0] = new
                if new.min() < 1e-100:
                    scale = last.max(axis=0)
                    last /= scale
                    log += np.log(scale)
        return log + np.log(last[0])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language and its probability for each text; ``UNDETERMINED`` and 0 without letters."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        split = [words_of(t) for t in texts]
        new = list({w for words in split for w in words} - self.known.keys())
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, self.table = {}, self.table[:0]
            new = list({w for words in split for w in words})
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.table = np.concatenate([self.table, self.word_logs(new)])
        found = []
        for words in split:
            if not words:
                found.append((UNDETERMINED, 0.0))
                continue
            total = self.table[[self.known[w] for w in words]].sum(0)
            share = np.exp(total - total.max())
            found.append((self.languages[int(share.argmax())], float(share.max() / share.sum())))
        return found

    def column(self, text: Column) -> Column:
        """Struct of lang_pred and score for a text column."""
        plain = (self.languages, self.pieces, self.logs)

        @F.pandas_udf("lang_pred string, score double")
        def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = LanguageModel(*plain)
            for texts in batches:
                parts = [model.predict(texts.iloc[i:i + 1_000].tolist()) for i in range(0, len(texts), 1_000)]
                yield pd.DataFrame([x for part in parts for x in part], columns=["lang_pred", "score"])

        return predicted(text)


def fit_languages(labelled: DataFrame, model_path: str, per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """The model of ``labelled`` (doc_id, text, lang), from about ``per_language`` documents of each language at most.

    Null languages and texts are ignored.  ``model_path`` names a public
    SentencePiece vocabulary; the file is read here and its pieces travel with
    the model.  Without labelled documents every prediction is undetermined.
    """
    with open(model_path, "rb") as f:
        proto = f.read()
    sample = bounded_sample(labelled.select("doc_id", "text", "lang"), "lang", "doc_id", per_language)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                words = Counter(w for t in texts for w in words_of(t))
                pieces = Counter()
                for ids, n in zip(model.encode(list(words), num_threads=1), words.values(), strict=True):
                    for i in ids:
                        pieces[i] += n
                yield pd.DataFrame({"lang": lang, "piece": list(pieces), "n": list(pieces.values())})

    rows = (with_workers(sample).mapInPandas(counted, "lang string, piece int, n long")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    _, pieces = _pieces(model_path)
    languages = sorted(rows["lang"].unique())
    place = {piece: i for i, piece in enumerate(sorted(pieces.values()))}
    counts = np.zeros((len(place) + 1, len(languages)))
    for lang, piece, n in rows.itertuples(index=False):
        counts[place.get(piece, -1), languages.index(lang)] += n
    logs = np.log((counts + SMOOTHING) / (counts + SMOOTHING).sum(0)) if languages else counts
    return LanguageModel(languages, {p: place[i] for p, i in pieces.items()}, logs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every document; null texts and texts without letters are undetermined."""
    return with_workers(docs).select("doc_id", model.column(F.col("text")).alias("p")).select("doc_id", "p.lang_pred", "p.score")
