import pytest

from pyspark.sql import functions as F

from feedlens.operators import topics
from feedlens.plans import stages


def _run(spark, replies):
    # Scripted model replies, made up for the test; None means the call raised.
    rows = [("run", 0, i + 1, r) for i, r in enumerate(replies)]
    df = spark.createDataFrame(rows, "run_id string, cluster int, attempt int, response string")
    attempts = topics.replay_labelling(df).persist()
    out = topics.labelling_outcome(attempts).first()
    parsed = topics.parse_topics(attempts).first()
    themes = topics.theme_summary(topics.parse_topics(attempts)).collect()
    return out, parsed, themes


CASES = [
    (['Sure: {"cluster_theme":"T","topics":[{"label":"a"},{"label":"b"}]} Bye'], 1, True, 0, "T", "a, b"),
    (["{}"], 1, True, 0, "Unknown", ""),
    (['{"topics":[{"explanation":"e"},{"label":"b"}]}'], 1, True, 0, "Unknown", ", b"),
    (["no json", "{bad}", '{"cluster_theme":"T"}'], 3, True, 2, "T", ""),
    (['{"a":1} {"b":2}'] * 3, 3, False, 6, None, None),
    ([None, None, None], 3, False, 6, None, None),
    (['{"cluster_theme": null, "topics": null}'], 1, True, 0, None, ""),
]


@pytest.mark.parametrize("replies,attempts,ok,waited,theme,labels", CASES)
def test_scripted_replies(spark, replies, attempts, ok, waited, theme, labels):
    out, parsed, themes = _run(spark, replies)
    assert out["attempts"] == attempts and out["succeeded"] == ok and out["waited_s"] == waited
    assert (parsed["error"] is None) == ok
    if ok:
        assert themes[0]["theme"] == theme and themes[0]["topics"] == labels
    else:
        assert themes == []


def test_parse_rejects_loose_json():
    assert not topics.parse_reply("{'a': 1}")["ok"]
    assert not topics.parse_reply('{"a": NaN}')["ok"]
    assert topics.parse_reply('x {"a": [1, {"b": 2}]} y')["ok"]


def test_prompt_blocks(spark):
    df = spark.createDataFrame([(0, 2, "second"), (0, 1, "first"), (1, 1, "only")], "cluster int, rank int, text string")
    got = {r["cluster"]: r for r in topics.cluster_prompts(df).collect()}
    assert got[0]["posts_block"] == "Post 1: first\n\nPost 2: second"
    assert got[0]["post_count"] == 2 and got[0]["prompt"].count(got[0]["posts_block"]) == 1
    assert "cluster_theme" in got[1]["prompt"]


def test_unsent_attempts_keep_one_failure_per_cluster(spark):
    prompts = spark.createDataFrame([(0, "p0"), (3, "p3")], "cluster int, prompt string")
    att = topics.unsent_attempts(prompts).withColumn("run_id", F.lit("r"))
    rows = sorted((r["cluster"], r["attempt"], r["error"], r["waited_s"]) for r in att.collect())
    assert rows == [(0, 1, topics.NO_CLIENT_ERROR, 0.0), (3, 1, topics.NO_CLIENT_ERROR, 0.0)]
    parsed = {r["cluster"]: r for r in topics.parse_topics(att).collect()}
    assert set(parsed) == {0, 3} and all(p["error"] == topics.NO_CLIENT_ERROR for p in parsed.values())
    assert topics.theme_summary(topics.parse_topics(att)).count() == 0


def test_model_calls_retry_and_fail_per_cluster(spark, tmp_path):
    # The prompts and replies are made up.
    good = '{"cluster_theme": "Soup", "topics": [{"label": "broth", "explanation": "hot"}]}'
    prompts = spark.createDataFrame([("r", 0, good, 1), ("r", 1, good, 2), ("r", 2, "no braces", 1), ("r", 3, good, 9)],
                                    "run_id string, cluster int, prompt string, from_call int")

    def factory():
        class Client:
            def complete(self, prompt, from_call, calls_made):
                if calls_made + 1 < from_call:
                    raise RuntimeError("busy")
                return prompt
        return Client()

    out = stages.label_prompts(prompts.coalesce(1), factory, str(tmp_path / "topics"), backoff_s=0.0,
                               request_columns=("from_call", "calls_made"))
    got = {r.cluster: r for r in out["topics"].collect()}
    assert {c: r.attempts for c, r in got.items()} == {0: 1, 1: 2, 2: 3, 3: 3}
    assert {c for c, r in got.items() if r.error is None} == {0, 1} and "busy" in got[3].error
    assert got[1].topics[0].label == "broth"
    assert len(spark.read.json(str(tmp_path / "topics" / "topics_json")).collect()) == 2
    assert {r.theme for r in out["themes"].collect()} == {"Soup"}


def test_a_stopped_labelling_run_calls_only_for_unanswered_prompts(spark, tmp_path):
    # Prompts and replies are made up.  Cluster 0 was answered before the stop and cluster 1 failed once.
    path, good = str(tmp_path / "attempts"), '{"cluster_theme": "Tea", "topics": []}'
    spark.createDataFrame([("r", 0, 1, None, good, None, 0.0), ("r", 1, 1, None, "{broken", "invalid JSON", 0.0)],
                          topics.ATTEMPT_SCHEMA).write.parquet(path)
    prompts = spark.createDataFrame([("r", c, f"prompt {c}") for c in range(4)], "run_id string, cluster int, prompt string")

    def factory():
        class Client:
            def complete(self, prompt):
                if prompt == "prompt 0":
                    raise RuntimeError("answered before")
                return good if prompt != "prompt 3" else "never an answer"
        return Client()

    def calls(run):
        rows = stages.finish_labelling(prompts, factory, path, str(tmp_path / run), backoff_s=0.0).collect()
        return {r.cluster: (r.stored_calls, r.new_calls, r.cluster_theme) for r in rows}

    assert calls("second") == {0: (1, 0, "Tea"), 1: (1, 1, "Tea"), 2: (0, 1, "Tea"), 3: (0, 3, None)}
    assert calls("third") == {0: (1, 0, "Tea"), 1: (2, 0, "Tea"), 2: (1, 0, "Tea"), 3: (3, 0, None)}
