import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import embedding
from feedlens.plans import jobs


def test_mean_and_dot_are_not_renormalised(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (1, [0.0, 1.0])], "user_id long, embedding array<double>")
    m = embedding.mean_vectors(df, "user_id").first()
    assert m["embedding"] == [0.5, 0.5] and m["embedded_posts"] == 2
    s = spark.createDataFrame([([1.0, 0.0], [0.5, 0.5])], "a array<double>, b array<double>")
    assert s.select(embedding.dot("a", "b")).first()[0] == pytest.approx(0.5)


def test_validation_reasons(spark):
    rows = [("0xA", "m", [1.0, 0.0, 0.0], 1), ("0xa", "m", [1.0, 0.0, 0.0], 1), ("0xb", "m", [0.0, 1.0, 0.0], 2),
            ("0xc", "m", [float("nan"), 1.0, 0.0], 3), ("0xd", "m", [1.0, 0.0], 4), ("0xe", "m", None, 5),
            ("0xf", "m", [None, 1.0, 0.0], 6)]
    df = spark.createDataFrame(rows, "Hash string, model string, embedding array<float>, t long").withColumn(
        "created_at", F.timestamp_seconds("t")).drop("t")
    clean, quarantine = embedding.validate_cast_vectors(df)
    # 0xA and 0xa normalise to one key with equal vector and time: one clean row.
    assert sorted(r["post_key"] for r in clean.collect()) == ["0xa", "0xb"]
    reasons = {r["Hash"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {"0xc": "bad_element", "0xd": "wrong_length", "0xe": "null_embedding", "0xf": "bad_element"}


def test_latest_vector_wins(spark):
    rows = [("k", "enc-small-v1", [1.0], 1), ("k", "enc-small-v1", [2.0], 5), ("k", "enc-small-v2", [3.0], 9)]
    df = spark.createDataFrame(rows, "post_key string, model string, embedding array<float>, t long").withColumn(
        "created_at", F.timestamp_seconds("t"))
    assert embedding.latest_vectors(df).first()["embedding"] == [2.0]


def test_hashing_encoder_unit_length_and_deterministic(spark):
    texts = ["hello world", "hello world", "another text entirely", "日本語 テキスト", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, cleaned_text string")
    out = {r["i"]: np.array(r["embedding"]) for r in
           embedding.embed_text(df, embedding.HashingEncoder(16)).collect()}
    for v in out.values():
        assert np.linalg.norm(v) == pytest.approx(1.0, abs=1e-6)
    assert np.array_equal(out[0], out[1])
    direct = embedding.HashingEncoder(16)(["hello world"])[0]
    assert np.allclose(out[0], direct / np.linalg.norm(direct))


def test_author_vectors_restrict_to_top_authors(spark, sf001):
    top = jobs.user_vectors_from_stored(spark, sf001).toPandas().set_index("user_id")
    every = jobs.author_vectors_all(spark, sf001).toPandas().set_index("user_id")
    assert set(top.index) <= set(every.index)
    # Top authors' vectors come from the same rows whichever set of authors is computed.
    for uid in top.index[:20]:
        assert np.allclose(top.loc[uid, "embedding"], every.loc[uid, "embedding"])


def test_store_round_trip(spark, sf001):
    original = jobs.user_vectors_from_stored(spark, sf001).toPandas().sort_values("user_id")
    stored = jobs.store_user_vectors(spark, sf001).toPandas().sort_values("user_id")
    assert list(stored.user_id) == list(original.user_id)
    assert str(stored.user_id.dtype) == "int64"
    assert all(np.array_equal(a, b) for a, b in zip(stored.embedding, original.embedding))


def test_hashing_encoder_counts_words():
    texts = ["one two_2 one", "café one 글", "", None, "?!"]
    words = [["one", "two_2", "one"], ["café", "one", "글"], [], [], []]
    expected = [np.bincount([zlib.crc32(w.encode()) % 16 for w in ws] or [0], minlength=16) * bool(ws) for ws in words]
    assert np.array_equal(embedding.HashingEncoder(16)(texts), expected)
