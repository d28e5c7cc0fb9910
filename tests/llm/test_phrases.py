import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedlens.llm import phrases

SCHEMA = "doc_id long, text string, LANG string, phrase string, n long"


def _by_hand(rows, least, top):
    """The same collocations from plain counts of every phrase."""
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                found[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {q[i:i + size] for q, b in frequent.items() for size in range(2, len(q)) for i in range(len(q) - size + 1)
                  if 100 * b >= 80 * frequent[q[i:i + size]]}
        ranked = []
        for p, a in frequent.items():
            if p not in hidden:
                score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def _mined(spark, rows, **options):
    docs = spark.createDataFrame([(i, text, lang, "own", 1) for i, (text, lang) in enumerate(rows)], SCHEMA)
    return sorted(map(tuple, phrases.mine_phrases(docs, **options).collect()))


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(3)
    words = ["The", "tea", "is", "hot", "é", "Éa", "x-y", "\x1c", "ß", "a b", *(f"w{i}" for i in range(30))]

    def text():
        return "".join(rng.choice(words[:rng.choice((6, 40))]) + rng.choice((" ",) * 12 + ("  ", "\t", ". ", ",", "\n", "\r\n", "!?"))
                       for _ in range(rng.randrange(120)))

    rows = [(text(), rng.choice(["en", "de", None, "und"])) for _ in range(150)]
    rows += [("New York city hall is big. " * 9, "en")] * 5 + [("", "fr"), (None, "fr"), (" .\t, ", None)]
    assert _mined(spark, rows, least=12, top=40) == _by_hand(rows, 12, 40)


def test_a_long_text_of_one_word_and_no_texts(spark):
    # "tea" begins no chunk, so the text is cut for its length alone; overlapping phrases all count.
    rows = [("tea " * 20_000, "en")]
    assert _mined(spark, rows) == _by_hand(rows, 30, 2000)
    assert _mined(spark, []) == _mined(spark, [(None, None)]) == []


@pytest.mark.parametrize("text", ["a b c d e f g", "a. b c\nd", " tail ,", ""])
def test_every_word_is_counted_in_one_chunk(monkeypatch, text):
    monkeypatch.setattr(phrases, "TRIGGER_EVERY", 2)
    _, chunks, shared = phrases.parse([text.encode()])
    assert sum(c.count(b" ") + 1 - c.count(b".") for c in chunks.to_pylist()) - int(np.sum(shared)) == len(re.findall(r"\w+", text))
