import math
import random
import re
from collections import Counter

import pytest

from feedlens.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _by_hand(docs, items, top):
    held = [(i, Counter(_terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n, total, df = len(held), sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in _terms(text) if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    words = [*(f"w{i}" for i in range(60)), "Éa", "tea", "TEA", "日本"]

    def text(n):
        return rng.choice((" ", "-", ". ")).join(rng.choice(words[:rng.choice((8, 64))]) for _ in range(n))

    docs = [(i, text(rng.randrange(60))) for i in range(700)] + [(700 + i, "tea for two w1") for i in range(30)]
    return docs + [(800, None), (801, " ?! "), (802, "w2 " * 5000)], [(i, text(9)) for i in range(12)] + [(50, None), (51, "!"), (52, "tea tea")]


def _ranked(spark, docs, items, top=20):
    d = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, SCORE long")
    b = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, Rank long")
    return sorted(map(tuple, ranking.rank_documents(d, b, top).collect()))


def test_ranking_equals_scoring_every_document(spark, corpus, monkeypatch):
    docs, items = corpus
    assert _ranked(spark, docs, items) == _by_hand(docs, items, 20)
    # An item that repeats is ranked once; small blocks of queries change nothing.
    monkeypatch.setattr(ranking, "QUERY_BYTES", 100)
    assert _ranked(spark, docs, [*items, items[0]], top=3) == _by_hand(docs, items, 3)


def test_balls_that_cannot_hold_a_result_are_skipped():
    import numpy as np
    import pyarrow as pa
    # Two far-apart groups of rows over different terms: a query on one group's term opens none of the other's balls.
    terms, rng = np.repeat([0, 1], 512), np.random.default_rng(1)
    rows = ranking.Vectors(np.arange(1025), terms, rng.integers(900, 1000, 1024))
    tree, best = ranking.BallTree(rows, 2), ranking.Best(5)
    opened = []
    monitored = type("Ids", (), {"take": lambda self, at: opened.extend(at.to_pylist()) or pa.array(range(1024)).take(at)})()
    tree.search(np.array([0]), np.array([1]), monitored, best)
    want = sorted(range(512), key=lambda i: (-rows.values[i], i))[:5]
    assert [i for _, _, i in best.found] == want and len(opened) < 512 and max(opened) < 512


def test_empty_tables(spark, corpus):
    assert _ranked(spark, [], corpus[1]) == _ranked(spark, corpus[0], []) == []
