import pytest
from pyspark.sql import functions as F

from feedlens.functions.keys import normalize_key
from feedlens.operators import engagement, profile, dedupe
from feedlens.plans import jobs
from feedlens.sources.tables import MissingColumnsError, read_posts

from helpers import rows

POSTS = [
    (1, "0xA1", "hello world one", 0, None),
    (1, " 0xa2 ", "hello world two", 10, ""),
    (1, " 0xa2 ", "hello world two", 10, ""),
    (2, "0xb1", "a reply to one", 20, "1:0xa1"),
    (2, "0xb2", None, 30, "0XA1"),
    (3, "0xc1", "gm", 40, "2:0xb1"),
    (3, "0xc2", "", 50, "9:0xff"),
]
REACTIONS = [
    (7, "1:0xa1", "Like", 1), (7, "1:0xa1", "Like", 1), (8, "0XA1", "Recast", 2), (9, "1: 0xA2", "Like", 3),
    (9, "2:0xb1", "like", 4), (9, "2:0xb2", "Like", 5), (9, "3:x:0xc1", "Like", 6), (9, None, "Like", 7),
]
POST_SCHEMA = "Fid long, Hash string, Text string, Timestamp long, ParentCastId string"
REACTION_SCHEMA = "Fid long, TargetCastId string, ReactionType string, Timestamp long"


@pytest.fixture()
def mini(spark):
    return spark.createDataFrame(POSTS, POST_SCHEMA), spark.createDataFrame(REACTIONS, REACTION_SCHEMA)


def test_mini_feed_metrics(mini):
    posts, reactions = mini
    m = {r["user_id"]: r for r in engagement.user_metrics(posts, reactions).collect()}
    assert (m[1]["cast_count"], m[1]["total_likes"], m[1]["total_recasts"], m[1]["total_replies"],
            m[1]["total_reactions"], m[1]["popularity_score"]) == (2, 4, 1, 2, 5, 17)
    assert m[1]["avg_likes_per_cast"] == pytest.approx(4 / 3)
    assert (m[2]["cast_count"], m[2]["total_likes"], m[2]["total_replies"], m[2]["popularity_score"]) == (1, 0, 1, 5)
    assert (m[3]["cast_count"], m[3]["total_reactions"], m[3]["popularity_score"]) == (1, 0, 0)
    top = engagement.top_users(engagement.user_metrics(posts, reactions), n=2, min_casts=1).collect()
    assert [r["user_id"] for r in top] == [1, 2]


def test_reference_keys(mini):
    _, reactions = mini
    keys = {r["target_key"]: r for r in engagement.reaction_counts(reactions).collect()}
    assert keys["x:0xc1"]["likes_count"] == 1
    assert keys[None]["total_reactions"] == 1
    assert keys["0xa2"]["likes_count"] == 1


def test_repartitioning_does_not_change_results(mini):
    posts, reactions = mini
    a = engagement.user_metrics(posts, reactions).toPandas()
    b = engagement.user_metrics(posts.repartition(5), reactions.repartition(3)).toPandas()
    assert rows(a) == rows(b)


def test_missing_column_fails_before_reading(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "Fid long, Hash string").write.parquet(str(tmp_path / "p"))
    with pytest.raises(MissingColumnsError):
        read_posts(spark, str(tmp_path / "p"))


def test_dedupe_keeps_earliest(spark):
    posts = spark.createDataFrame([(1, "0xA", "t", 5, None), (1, " 0xa", "t", 3, None), (2, "0xb", "u", None, None),
                                   (2, "0xB", "u", 9, None)], POST_SCHEMA)
    got = {r["post_key"]: r["Timestamp"] for r in dedupe.dedupe_posts_by_key(posts).collect()}
    assert got == {"0xa": 3, "0xb": 9}


ORACLE_QUERIES = ["reaction_counts", "reply_counts", "post_engagement", "user_metrics", "active_users",
                  "popular_users", "top_user_summary", "usable_posts", "posts_of_top_users", "user_timeline",
                  "viral_posts", "dataset_profile", "unmatched_reactions", "reaction_type_mix", "clean_text",
                  "text_or_placeholder", "clean_documents"]
JOB = {"clean_text": jobs.clean_text_job, "text_or_placeholder": jobs.text_or_placeholder_job}


def test_approx_profile_close(spark, sf001):
    exact = jobs.dataset_profile(spark, sf001).first()
    approx = jobs.approx_dataset_profile(spark, sf001).first()
    assert approx["posts"] == exact["posts"] and approx["reactions"] == exact["reactions"]
    assert abs(approx["authors"] - exact["authors"]) <= 0.05 * exact["authors"]


def test_approx_top_targets(spark, sf001):
    counts = jobs.reaction_counts(spark, sf001).where(F.col("target_key").isNotNull()).toPandas()
    n = counts.total_reactions.sum()
    got = jobs.approx_top_targets(spark, sf001).toPandas().set_index("target_key")
    heavy = counts[counts.total_reactions >= 0.01 * n]
    assert set(heavy.target_key) <= set(got.index)
    exact = counts.set_index("target_key").total_reactions
    for key, est in got.est_reactions.items():
        assert exact[key] >= 0.005 * n
        assert abs(est - exact[key]) <= 0.001 * n


def test_unmatched_law(spark, sf001):
    r = profile.unmatched_reactions(read_posts(spark, f"{sf001}/casts.parquet"),
                                    spark.read.parquet(f"{sf001}/reactions.parquet")).first()
    assert r["null_targets"] + r["unmatched"] + r["matched"] == r["reactions"]


def test_stage_one_has_no_python(spark, sf001):
    plan = jobs.top_users_frame(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_posts_are_cleaned_once(spark, capsys):
    """The cleaning rule has three replacements; filter and result share them."""
    posts = spark.createDataFrame([("Hello @you, a long enough post",), ("hi",), ("",), (None,)], "text string")
    for c in ("user_id", "post_hash", "post_key", "datetime", "likes_count", "recasts_count", "reply_count", "engagement_score"):
        posts = posts.withColumn(c, F.lit(1))
    usable = engagement.usable_posts(posts)
    usable.explain("simple")
    assert capsys.readouterr().out.count("regexp_replace(") == 3
    assert [r["cleaned_text"] for r in usable.collect()] == ["hello , a long enough post"]


def test_keys_lose_every_space_separator(spark):
    raw = ["  0XAB ", "\u00a0 0xAb\u3000", "\t0xab", "\u20280xab", " 0x\u00c9 ", "", "  ", None]
    rows = spark.createDataFrame(list(enumerate(raw)), "i int, h string").select("i", normalize_key("h").alias("k")).collect()
    assert [r["k"] for r in sorted(rows)] == ["0xab", "0xab", "\t0xab", "\u20280xab", "0x\u00e9", "", "", None]
