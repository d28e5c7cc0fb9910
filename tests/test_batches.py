import tempfile

import numpy as np
from pyspark.sql import functions as F

from feedlens.operators import engagement
from feedlens.plans import jobs
from feedlens.sources.tables import FeedTables
from feedlens.streaming import  upsert


def test_merged_engagement_equals_batch(spark):
    # Made-up posts and reactions with dirty keys; merged in three batches, one repeated.
    posts = spark.createDataFrame([
        (1, " 0XAA ", "hello there friends", 10, None), (2, "0xbb", "reply text here ok", 20, "1:0xaa"),
        (2, "0xbb", "reply text here ok", 20, "1:0xaa"), (3, "0xcc", None, 30, "0XBB")],
        "Fid long, Hash string, Text string, Timestamp long, ParentCastId string")
    reactions = spark.createDataFrame([
        (9, "1:0xaa", "Like", 11), (9, "1: 0XAA", "Recast", 12), (8, "0xbb", "like", 21),
        (8, "0xdd", "Like", 22), (7, None, "Like", 23)],
        "Fid long, TargetCastId string, ReactionType string, Timestamp long")
    root = tempfile.mkdtemp(prefix="mor-eng-")
    plan = [("r", None, reactions), ("p1", posts.where("Fid = 1"), None), ("r", None, reactions),
            ("p2", posts.where("Fid != 1"), None)]
    for bid, p, r in plan:
        out = upsert.merge_post_engagement(spark, root, bid, p, r)
    want = (engagement.post_engagement(posts, reactions)
            .select("post_key", "likes_count", "recasts_count", "reply_count", "total_reactions",
                    "engagement_score").distinct())
    cols = want.columns
    assert sorted(map(tuple, out.select(*cols).collect())) == sorted(map(tuple, want.collect()))


def test_merged_author_vectors_equal_batch(spark, sf0001):
    t = FeedTables(spark, sf0001)
    posts, vectors = t.posts(), t.cast_vectors()

    def part(df, i):
        return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == i)

    root = tempfile.mkdtemp(prefix="mor-vec-")
    plan = [("v1", None, part(vectors, 1)), ("p0", part(posts, 0), None), ("v0", None, part(vectors, 0)),
            ("p2", part(posts, 2), None), ("v1", None, part(vectors, 1)), ("p1", part(posts, 1), None),
            ("v2", None, part(vectors, 2))]
    for bid, p, v in plan:
        out = upsert.merge_author_vectors(spark, root, bid, p, v)
    a = out.toPandas().sort_values("user_id")
    b = jobs.author_vectors_all(spark, sf0001).toPandas().sort_values("user_id")
    assert list(a.user_id) == list(b.user_id) and list(a.embedded_posts) == list(b.embedded_posts)
    assert all(np.allclose(x, y) for x, y in zip(a.embedding, b.embedding))
