"""Document quality by a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics.  A Gaussian is
fitted to each class, its covariance shrunk towards the pooled variances, and
a document's score comes from the difference of its log-densities.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import with_workers

STATISTICS = ("words", "distinct_words", "word_length", "top_word", "repeated_lines", "capitals", "symbols", "stops",
              "shouts", "digits", "short_lines")
SHRINKAGE = 0.1
_CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "symbols": b"#$%&*+<>=@[]^_`{|}~\\/", "stops": b".,;:",
            "shouts": b"!?", "digits": b"0123456789"}
_ROWS = {k: np.frombuffer(v, np.uint8) for k, v in _CLASSES.items()}


def document_statistics(text: str | None) -> list[float]:
    """The transformed statistics of a whole text, in the order of ``STATISTICS``; null counts as empty.

    Counts are logarithms, shares are arcsines of their square roots.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    counts = Counter(words)
    lines = [x for x in raw.split(b"\n") if x]
    chars = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    solid = max(1, sum(map(len, words)))
    share = {k: chars[rows].sum() / solid for k, rows in _ROWS.items()}
    share["top_word"] = counts.most_common(1)[0][1] / n if n else 0.0
    share["repeated_lines"] = 1 - len(set(lines)) / len(lines) if lines else 0.0
    share["short_lines"] = sum(len(x) < 30 for x in lines) / len(lines) if lines else 0.0
    values = {"words": np.log1p(n), "distinct_words": np.log1p(len(counts)), "word_length": np.log(solid / max(1, n))}
    values |= {k: np.arcsin(np.sqrt(min(1.0, v))) for k, v in share.items()}
    return [float(values[k]) for k in STATISTICS]


def statistics(text: str) -> Column:
    """``document_statistics`` of the column named ``text``."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([document_statistics(t) for t in texts])

    return measured(text)


@dataclass(frozen=True)
class QualityModel:
    """Two Gaussians: means, inverse Cholesky factors of the covariances and log-normalisers, bad class first."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    @property
    def fitted(self) -> bool:
        """Whether both classes had enough rows to compare; if not, scores say nothing about a single document."""
        return bool(len(self.means))

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row."""
        if not self.fitted:
            return np.full(len(vectors), float(self.constants[0]))
        far = [((vectors - m) @ w.T) ** 2 for m, w in zip(self.means, self.whiten, strict=True)]
        bad, good = (c - f.sum(1) / 2 for c, f in zip(self.constants, far, strict=True))
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))

    def column(self, vectors: Column) -> Column:
        """Scores of a column of statistics."""
        @F.pandas_udf("double")
        def scored(v: pd.Series) -> pd.Series:
            return pd.Series(self.score(np.array(v.tolist(), float).reshape(-1, len(STATISTICS))))

        return scored(vectors)


def fit_quality(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """The model of ``labelled`` (vector: statistics, label: 1 good, 0 bad), from sums that Spark adds up.

    Rows with a null label are ignored.  Where a class has fewer than two rows
    there is nothing to compare, and every score is the share of good rows,
    one half if there are none.
    """
    d = len(STATISTICS)
    x = [F.col("vector")[i] for i in range(d)]
    sums = [F.sum(a) for a in x] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]
    rows = {r[0]: r[1:] for r in labelled.filter("label in (0, 1)").groupBy("label").agg(F.count("*"), *sums).collect()}
    n = np.array([rows[c][0] if c in rows else 0 for c in (0, 1)], float)
    if n.min() < 2:
        return QualityModel(np.empty((0, d)), np.empty((0, d, d)), np.array([(n[1] + 1) / (n.sum() + 2)]))
    means, spreads = [], []
    for c in (0, 1):
        mean = np.array(rows[c][1:d + 1]) / n[c]
        square = np.zeros((d, d))
        square[np.triu_indices(d)] = rows[c][d + 1:]
        square = (square + np.triu(square, 1).T) / n[c]
        means.append(mean)
        spreads.append(square - np.outer(mean, mean))
    pooled = np.diag(np.diag((n[0] * spreads[0] + n[1] * spreads[1]) / n.sum()) + 1e-4)
    whiten, constants = [], []
    for c in (0, 1):
        weight = min(1.0, shrinkage + d / n[c])
        factor = np.linalg.cholesky((1 - weight) * spreads[c] + weight * pooled)
        whiten.append(np.linalg.inv(factor))
        constants.append(np.log(n[c] / n.sum()) - np.log(np.diag(factor)).sum())
    return QualityModel(np.array(means), np.array(whiten), np.array(constants))


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, vector) of every document."""
    return with_workers(docs).select("doc_id", statistics("text").alias("vector"))
