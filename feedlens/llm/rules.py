"""Quality rules whose cutoffs come with a guarantee on good documents.

Each rule measures one fault.  On labelled documents an exact binomial test
tells, for ever stricter cutoffs, whether the rule rejects no more than an
allowed share of good documents; testing stops at the first failure, so all
cutoffs before it hold together.  The allowed error is divided over rules and
strata.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import with_workers

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 30
# Good documents that all rules together may reject, and the chance that this fails to hold anywhere.
RISK, ERROR = 0.02, 0.05
STEPS = 200
# A cutoff is worth its cost if it rejects this many times the share of bad documents as of good ones.
GAIN = 5.0

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_SPACE = bytes([32, *range(9, 14)])
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
# Faults from 0 to 1, larger is worse.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "long_words": "word_chars / (word_chars + 10.0 * greatest(n_words, 1))",
    "short_words": "n_words / greatest(word_chars, 1)",
}


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside any run of ``window`` words that occurs twice or more, the first time included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    names: dict[bytes, int] = {}
    ranks = np.array([names.setdefault(w, len(names)) for w in words], np.int64)
    if len(names) == len(words):
        return 0
    # Ranks of runs of 2, 4, 8 words from ranks of their halves: equal ranks mean equal words.
    span = 1
    while span < window:
        step = min(span, window - span)
        pairs = ranks[:len(ranks) - step] * (int(ranks.max()) + 1) + ranks[step:]
        span += step
        if span < window:
            ranks = np.unique(pairs, return_inverse=True)[1]
    order = np.sort(pairs)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(pairs, twice))
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    return int((np.cumsum(edge) > 0).sum())


def measures(text: str | None) -> list[int]:
    """The values of ``MEASURES`` for a whole text; null counts as empty.

    Words are runs of anything but ASCII white space, and a line that holds
    none isn't counted.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    chars = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    return [len(words), len(text) - int(chars[list(_SPACE)].sum()), int(chars[_SYMBOLS].sum()),
            len(lines) - len(set(lines)), repeated_words(words), len(lines)]


def measure_documents(docs: DataFrame, *keep: str) -> DataFrame:
    """doc_id, the columns ``keep`` and ``MEASURES`` of every document."""
    @F.pandas_udf("array<long>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measures(t) for t in texts])

    rows = with_workers(docs).select("doc_id", *keep, measured("text").alias("m"))
    return rows.select("doc_id", *keep, *[F.col("m")[i].alias(name) for i, name in enumerate(MEASURES)])


def base_failed() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """Exact binomial probability of at most ``k`` successes in ``n`` trials."""
    if k >= n:
        return 1.0
    total, i = 0.0, k
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    while i >= 0 and term > total * 1e-17:
        total += term
        term *= i * (1 - p) / ((n - i + 1) * p)
        i -= 1
    return min(1.0, total) if k <= n * p else max(min(1.0, total), 0.5)


def choose_cutoffs(counts: pd.DataFrame, risk: float = RISK, error: float = ERROR) -> dict[str, dict[str, float]]:
    """For each stratum, the rules that may reject there and the fault above which they do.

    ``counts`` has stratum, rule, label, step and n: labelled documents by the
    step of their fault.  A stratum with too few good documents for the test
    gets no cutoff.
    """
    cutoffs: dict[str, dict[str, float]] = {}
    level = error / max(1, counts["stratum"].nunique() * len(RULES))
    for (stratum, rule), rows in counts.groupby(["stratum", "rule"]):
        by = {c: np.bincount(x["step"], x["n"], STEPS + 1) for c, x in rows.groupby("label")}
        good, bad = (by.get(c, np.zeros(STEPS + 1)) for c in (1, 0))
        best = (0.0, None)
        for step in range(STEPS, 0, -1):
            lost = int(good[step:].sum())
            if chance_of_at_most(lost, int(good.sum()), risk / len(RULES)) > level:
                break
            gain = bad[step:].sum() / max(1, bad.sum()) - GAIN * lost / max(1, good.sum())
            best = max(best, (gain, step), key=lambda x: x[0])
        if best[1]:
            cutoffs.setdefault(stratum, {})[rule] = best[1] / STEPS
    return cutoffs


def fit_rules(labelled: DataFrame, risk: float = RISK, error: float = ERROR) -> dict[str, dict[str, float]]:
    """Cutoffs from ``labelled``: ``MEASURES``, stratum, and label 1 for good or 0 for bad documents.

    Documents that the fixed rules reject, and null labels, don't count.
    """
    steps = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.least(
        F.floor(F.expr(fault) * STEPS), F.lit(STEPS)).cast("int").alias("step")) for name, fault in RULES.items()]))
    counts = (labelled.filter("label in (0, 1)").filter(~base_failed()).select("stratum", "label", steps.alias("s"))
              .groupBy("stratum", "label", "s.rule", "s.step").agg(F.count("*").alias("n")).toPandas())
    return choose_cutoffs(counts, risk, error)


def rejected(cutoffs: dict[str, dict[str, float]], stratum: Column) -> Column:
    """Whether a rule's cutoff for the row's stratum rejects it; strata without cutoffs keep everything."""
    out = F.lit(False)
    for name, rules in cutoffs.items():
        for rule, cutoff in rules.items():
            out = out | ((stratum == F.lit(name)) & (F.floor(F.expr(RULES[rule]) * STEPS) >= round(cutoff * STEPS)))
    return out
