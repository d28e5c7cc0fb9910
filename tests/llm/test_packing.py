import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedlens.llm import packing

TEXTS = ["", None, "one", "Don't stop. DON'T, now!! x'.", "H̱. T̈ é. ΑΣ. İ", "a\x1cb c\x85d", "word " * 5000, "日本語 🎉",
         "<|endoftext|> in a text", "y" * 3000, "same text", "same text", "tab\tand\n\nlines. 12.5%"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark, path):
    docs = spark.createDataFrame([(i, t, "own", 3) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, Start long")
    rows = packing.pack_documents(docs.coalesce(2), path).collect()
    parts, places = defaultdict(dict), defaultdict(dict)
    for r in rows:
        parts[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        places[r.sequence_id][r.offset] = len(r.ids) // 4
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [t for s in sorted(parts[i]) for t in parts[i][s]] == want
        assert {r.doc_tokens for r in rows if r.doc_id == i} == {len(want)}
    for held in places.values():
        assert sorted(held) == [0, *np.cumsum([held[o] for o in sorted(held)])[:-1]]
        size = sum(held.values())
        assert size <= 2048 and size & (size - 1) == 0


def test_costs_are_more_even_than_in_order_of_arrival():
    lengths = np.random.default_rng(1).integers(1, 1500, 2000)
    cost = defaultdict(float)
    for _, _, n, sequence, _ in packing.pack(lengths):
        cost[sequence] += n * n
    total, arrival = np.cumsum(lengths), defaultdict(float)
    for end, n in zip(total, lengths, strict=True):
        for s in range((end - n) // 2048, (end - 1) // 2048 + 1):
            arrival[s] += (min(end, (s + 1) * 2048) - max(end - n, s * 2048)) ** 2
    full = len(lengths) and int(lengths.sum()) // 2048
    assert np.std([cost[s] for s in range(full)]) < 0.7 * np.std([arrival[s] for s in range(full)])


def test_no_documents(spark, path):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
    assert packing.sequence_lengths(0).tolist() == [] and packing.sequence_lengths(2048 + 5).tolist() == [2048, 4, 1]
