from pathlib import Path

from feedlens.operators.embedding import HashingEncoder, OnnxSentenceEncoder
from feedlens.plans.pipeline import describe
from feedlens.sources.store import StageStore, checkpointed


def _build(spark, value):
    def build(folder):
        spark.createDataFrame([(value,)], "v int").write.parquet(f"{folder}/t")
        return {"t": f"{folder}/t"}
    return build


def test_reuse_only_when_asked_and_matching(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    t, m, a = checkpointed(store, "s", {"n": 1}, None, True, _build(spark, 1))
    assert a == "computed" and t["t"].first()["v"] == 1
    t, m2, a = checkpointed(store, "s", {"n": 1}, None, True, _build(spark, 2))
    assert a == "reused" and m2["run_id"] == m["run_id"] and t["t"].first()["v"] == 1
    _, _, a = checkpointed(store, "s", {"n": 1}, None, False, _build(spark, 3))
    assert a == "computed"
    _, _, a = checkpointed(store, "s", {"n": 2}, None, True, _build(spark, 4))
    assert a == "computed"
    _, _, a = checkpointed(store, "s", {"n": 2}, "other-upstream", True, _build(spark, 5))
    assert a == "computed"


def test_unreadable_store_recomputes(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    _, m, _ = checkpointed(store, "s", {}, None, True, _build(spark, 1))
    # Corrupt the stored table: a later reuse must notice and recompute.
    import glob
    for f in glob.glob(f"{m['tables']['t']}/*.parquet"):
        with open(f, "wb") as fh:
            fh.write(b"not parquet")
    t, _, a = checkpointed(store, "s", {}, None, True, _build(spark, 7))
    assert a == "computed" and t["t"].first()["v"] == 7


def test_incomplete_write_is_never_reused(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))

    def failing(folder):
        spark.createDataFrame([(1,)], "v int").write.parquet(f"{folder}/t")
        raise RuntimeError("stopped before the manifest")

    try:
        checkpointed(store, "s", {}, None, True, failing)
    except RuntimeError:
        pass
    assert store.latest("s") is None


def test_an_input_replaced_in_place_is_another_input(spark, tmp_path):
    import os

    from feedlens.sources.store import input_identity

    path = str(tmp_path / "posts.parquet")
    spark.range(5).toPandas().to_parquet(path)
    first = input_identity(spark.read.parquet(path))
    assert input_identity(spark.read.parquet(path)) == first
    spark.range(5, 10).toPandas().to_parquet(path)
    os.utime(path, (1, 1))
    assert input_identity(spark.read.parquet(path)) != first


def test_a_stored_table_that_lost_a_file_is_built_again(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))

    def build(folder):
        spark.range(10, numPartitions=2).write.parquet(f"{folder}/t")
        return {"t": f"{folder}/t"}

    _, m, _ = checkpointed(store, "s", {}, None, True, build)
    assert checkpointed(store, "s", {}, None, True, build)[2] == "reused"
    next(Path(m["tables"]["t"]).glob("*.parquet")).unlink()
    t, _, action = checkpointed(store, "s", {}, None, True, build)
    assert action == "computed" and t["t"].count() == 10


def test_only_known_encoders_and_clients_count_as_the_same():
    assert describe(HashingEncoder()) == describe(HashingEncoder()) != describe(HashingEncoder(32))
    first, second = (OnnxSentenceEncoder(f"{name}.onnx", "words.json") for name in "ab")
    assert describe(first) != describe(second)
    assert describe(describe) == describe(describe) != describe(checkpointed)
    client = lambda: None
    assert describe(client) != describe(client)
    client.identity = "labels-v1"
    assert describe(client) == describe(client)
