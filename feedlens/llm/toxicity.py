"""Toxic documents by boosted trees over dense features, with calibrated scores.

A lexicon of words and word beginnings is learned from labelled documents and
joined with a short list of common insults.  Trees see how dense its hits are,
how close they stand to "you", and how a text uses capitals, punctuation and
disguised spellings.  An isotonic fit on documents kept from the trees turns
their output into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.frames import bounded_sample, stored, with_workers

# Labelled documents of each class, at most, that lexicon, trees and calibration learn from.
DOCS_PER_CLASS = 2_000
TREES, DEPTH, LEAST_LEAF = 20, 3, 10
# A lexicon entry is in this share of toxic documents, and so many times rarer elsewhere.  Entries that clean
# documents hold now and then still count: the trees see how many of them a text has.
LEAST_SHARE, LEAST_ODDS = 0.02, 6
BEGINNINGS = (4, 5, 6)

# Common insults in English, French, German and Spanish.
INSULTS = frozenset("""idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown imbecile
retard dumbass bastard bitch asshole connard salope crétin abruti débile arschloch trottel vollidiot dummkopf schlampe
imbécil estúpido estúpida idiota gilipollas cabrón""".split())
SECOND_PERSON = frozenset("you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch "
                          "sie ihnen tú ti tus usted ustedes vosotros".split())
NEAR_WORDS = 4
# Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
_WORDS = re.compile(r"[^\W_]+")
_DISGUISED = re.compile(r"[a-z]+[013457@$!*]+[a-z]+")

FEATURES = ("hits", "distinct_hits", "hit_share", "insult_share", "near_you", "disguised_hits", "disguised_share",
            "capitals", "shouts", "punctuation", "words")


def _keys(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


@dataclass
class Lexicon:
    """Learned entries; one that ends in ``*`` is the beginning of a word."""

    entries: frozenset[str]

    def __post_init__(self):
        self.known: dict[str, bool] = {}

    def has(self, word: str) -> bool:
        if word not in self.known:
            if len(self.known) > 500_000:
                self.known.clear()
            self.known[word] = word in INSULTS or any(k in self.entries for k in _keys(word))
        return self.known[word]

    def features(self, text: str | None) -> list[float]:
        """The values of ``FEATURES`` for a whole text; null counts as empty."""
        text = text or ""
        lower = text.lower()
        words = _WORDS.findall(lower)
        n = max(1, len(words))
        hits = [i for i, w in enumerate(words) if self.has(w)]
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
        disguised = _DISGUISED.findall(lower)
        chars = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=128)
        size = max(1, len(text))
        return [float(x) for x in (
            np.log1p(len(hits)), np.log1p(len({words[i] for i in hits})), len(hits) / n,
            sum(words[i] in INSULTS for i in hits) / n, near / n,
            sum(self.has(w.translate(DISGUISES).replace("*", "")) for w in disguised), len(disguised) / n,
            chars[65:91].sum() / size, chars[[33, 63]].sum() / size,
            (chars[33:48].sum() + chars[58:65].sum()) / size, np.log1p(len(words)))]


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Entries that mark toxic documents in ``labelled`` (text, label); copies of a text count once."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for frame in frames:
            for text, label in frame[["text", "label"]].itertuples(index=False):
                words = set(_WORDS.findall(text.lower()))
                seen[label].update(set(chain.from_iterable(_keys(w) for w in words if len(w) > 2)))
        for label, keys in ((label, keys) for label, keys in seen.items() if keys):
            n = np.array(list(keys.values()), np.int64)
            yield pd.DataFrame({"entry": list(keys), "toxic": n * label, "clean": n * (1 - label)})

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = (sizes.get(c, 0) for c in (1, 0))
    least = max(4, LEAST_SHARE * toxic)
    rows = (labelled.mapInPandas(counted, "entry string, toxic long, clean long").groupBy("entry")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .filter((F.col("toxic") >= least) & (F.col("toxic") * (clean + 1) >= LEAST_ODDS * (toxic + 1) * F.col("clean"))))
    # An entry is in at least one toxic document in fifty, so the list is short.
    return Lexicon(frozenset(r["entry"] for r in rows.select("entry").collect()))


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration; without trees every score is ``constant``."""

    lexicon: Lexicon
    trees: object = None
    calibration: object = None
    constant: float = 0.0

    def vectors(self, docs: DataFrame, *keep: str) -> DataFrame:
        """doc_id, the columns ``keep`` and the features of every document."""
        entries = self.lexicon.entries

        @F.pandas_udf("array<double>")
        def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            lexicon = Lexicon(entries)
            for texts in batches:
                yield pd.Series([lexicon.features(t) for t in texts])

        return with_workers(docs).select("doc_id", *keep, array_to_vector(features("text")).alias("features"))

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score) of every document; empty and null texts are scored like others."""
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.constant).alias("score"))
        rated = self.trees.transform(self.vectors(docs)).select("doc_id", vector_to_array("probability")[1].alias("rated"))
        return self.calibration.transform(rated).select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = DOCS_PER_CLASS) -> ToxicityModel:
    """The model of ``docs`` that ``labels`` (doc_id, label: 1 toxic, 0 not) marks.

    Copies of a text with the same label count once, and texts are read whole.  About ``per_class`` labelled documents of each class are used, chosen by a
    hash of doc_id.  Null labels are ignored.  With fewer than ten documents
    of a class there is no model, and every score is the toxic share.
    """
    labels = labels.filter("label in (0, 1)").select("doc_id", "label")
    chosen = bounded_sample(labels, "label", "doc_id", per_class)
    sample = stored(with_workers(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                    .join(F.broadcast(chosen), "doc_id").dropDuplicates(["text", "label"]))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if min(sizes.get(0, 0), sizes.get(1, 0)) < 10:
        return ToxicityModel(Lexicon(frozenset()), constant=sizes.get(1, 0) / max(1, sum(sizes.values())))
    # A quarter of each class is for calibration; neither lexicon nor trees see it.
    turn = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id", F.lit("part")), "text"))
    sample = stored(sample.withColumn("part", turn % 4))
    model = ToxicityModel(learn_lexicon(sample.filter("part > 0")))
    rows = stored(model.vectors(sample, "label", "part").coalesce(2))
    model.trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, seed=1, labelCol="label",
                                minInstancesPerNode=LEAST_LEAF).fit(rows.filter("part > 0"))
    # A class sampled more thinly weighs more, so that scores are probabilities among all documents.
    given = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    weight = F.when(F.col("label") == 1, given[1] / sizes[1]).otherwise(given[0] / sizes[0])
    held = model.trees.transform(rows.filter("part = 0")).select(
        vector_to_array("probability")[1].alias("rated"), F.col("label").cast("double").alias("label"), weight.alias("weight"))
    model.calibration = IsotonicRegression(featuresCol="rated", predictionCol="score", weightCol="weight").fit(held)
    return model
