import datetime as dt

import numpy as np

from feedlens.operators.vector_store import VectorStore
from feedlens.plans import stages


def _logging_encoder(log):
    """An encoder that appends the texts it gets to a file."""
    def encode(texts):
        with open(log, "a") as f:
            f.writelines(t + "\n" for t in texts)
        return np.array([[len(t), 1.0] for t in texts])
    return encode


def test_each_text_is_encoded_once(spark, tmp_path):
    log = tmp_path / "texts"
    log.touch()
    days = [dt.datetime(2024, m, 5) for m in (1, 2, 3)]
    rows = [("a", days[0], "one"), ("b", days[0], "one"), ("c", days[1], "one"), ("d", days[1], "three"), ("e", days[2], "three")]
    posts = spark.createDataFrame(rows, "post_key string, datetime timestamp_ntz, cleaned_text string")
    store = VectorStore(str(tmp_path / "store"), _logging_encoder(str(log)), "lengths")
    first = stages.embed_by_month(posts.where("post_key < 'e'"), store, str(tmp_path / "first"))
    assert sorted(log.read_text().split()) == ["one", "three"]
    second = stages.embed_by_month(posts, store, str(tmp_path / "second"))
    assert sorted(log.read_text().split()) == ["one", "three"]
    got = {r.post_key: (r.month.month, r.encoded_in.month) for r in second.collect()}
    assert got == {"a": (1, 1), "b": (1, 1), "c": (2, 1), "d": (2, 2), "e": (3, 2)}
    assert all(abs(np.linalg.norm(r.embedding) - 1) < 1e-6 for r in first.collect())
    other = VectorStore(str(tmp_path / "store"), _logging_encoder(str(log)), "another encoder")
    assert other.read(spark).isEmpty()
