import random
import re

import xxhash
from pyspark.sql import functions as F

from feedlens.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Least id reachable over all close pairs, by repeated passes."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            m = min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= max_bits)
            changed |= m < least[i]
            least[i] = m
    return least


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "two Words", "x" * 50_000, "a b c d", "A b\tc  d"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice([30, 200, 500]))
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in made_up_texts():
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_groups_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(rows).collect()}
    assert got == plain_groups({i: plain_fingerprint(t) for i, t in enumerate(texts)}, 4)


def test_large_buckets_are_compared_in_chunks_without_losing_links(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(20) << 40 for _ in range(3)}
    for p in list(prints):
        prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)}
    rows = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    for chunk in (3, 10_000):
        links = simhash.near_links(rows, 4, chunk)
        comps = {r.node: r.root for r in simhash.connected_components(links).collect()}
        want = plain_groups({p - (p >> 63 << 64): p for p in prints}, 4)
        assert {k: comps.get(k, k) for k in want} == want


def test_no_task_gets_a_whole_large_bucket(spark):
    keyed = spark.range(2_000).select(F.when(F.col("id") < 1_990, 7).otherwise(F.col("id")).alias("key"), F.col("id").alias("fingerprint"))
    buckets = {}
    for r in simhash.dealt_out(keyed, 200).collect():
        buckets.setdefault(r.key, []).append((r.fingerprint, r.side))
    assert max(map(len, buckets.values())) < 600
    met = {(a, b) for rows in buckets.values() for a, i in rows for b, j in rows if a < b and (i == 0 or i != j)}
    assert len(met) == 1_990 * 1_989 // 2


def test_one_document_of_each_group_stays(spark, docs_schema):
    rows = [(3, "same text here again and again", "en", "a", 1), (1, "same text here again and again", "en", "a", 1),
            (1, "same text here again and again", "en", "a", 1), (None, "no id", None, None, None), (7, None, None, None, None),
            (9, "", None, None, 0)]
    kept = simhash.one_per_group(spark.createDataFrame(rows, docs_schema))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 7]
    assert simhash.one_per_group(kept.limit(0)).count() == 0
