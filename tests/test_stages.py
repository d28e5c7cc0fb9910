"""Stages two to five on a small feed whose results are worked out by hand."""

import csv
import datetime as dt
import glob
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import clustering, embedding, representatives as reps, topics
from feedlens.plans import stages
from feedlens.sources import sinks

FEED = ("user_id long, post_hash string, text string, cleaned_text string, datetime timestamp_ntz, likes_count long, "
        "recasts_count long, reply_count long, engagement_score long")


def _letters():
    """An encoder whose vectors say how often x and y occur; being local, it travels to the workers."""
    return lambda texts: np.array([[t.count("x"), t.count("y")] for t in texts], float)


@pytest.fixture(scope="module")
def feed(spark):
    day = dt.datetime(2024, 3, 1, 9, 30)
    rows = [(1, "a", "xxxx", 9, 0), (1, "b", "xxxx yyy", 5, 0), (1, "c", "xxxxx", 1, 0),  # c has too little engagement
            (2, "d", "yyyy", 5, 0), (2, "e", "xxx yyyy", 5, 1), (2, "g", "xxxxxx", 5, -1),  # equal scores: newest first
            (3, "f", 'xxxx, "yyy"\nend', 0, 0), (9, "h", "xxxx", 99, 0)]  # author 9 is in no cluster
    posts = [(u, h, t, t, day + dt.timedelta(days=d), s, 0, 0, s) for u, h, t, s, d in rows]
    return spark.createDataFrame(posts, FEED).withColumn("post_key", F.col("post_hash"))


@pytest.fixture(scope="module")
def chosen(spark, feed, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("stage4"))
    assignments = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 2)], "user_id long, cluster int")
    centers = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [1.0, 1.0])], "cluster int, center array<double>")
    table = stages.representative_posts(feed, assignments, centers, _letters(), out, posts_per_user=2, posts_per_cluster=3)
    return table, out


def test_representatives_are_the_engaging_posts_nearest_the_centre(chosen):
    got = [(r.cluster, r.rank, r.post_hash, round(r.similarity, 6)) for r in chosen[0].orderBy("cluster", "rank").collect()]
    assert got == [(0, 1, "a", 1.0), (0, 2, "b", 0.8), (0, 3, "e", 0.6), (1, 1, "f", 1.2)]


def test_exported_representatives_read_back(chosen):
    lines = [json.loads(line) for f in glob.glob(f"{chosen[1]}/representatives_json/part-*") for line in open(f, encoding="utf-8")]
    records = {r["cluster"]: r["posts"] for r in lines}
    assert records[2] == [] and [p["post_hash"] for p in records[0]] == ["a", "b", "e"]
    assert records[1][0]["text"] == 'xxxx, "yyy"\nend' and records[1][0]["datetime"] == "2024-03-01T09:30:00"


def test_top_posts_of_an_author(feed):
    got = {(r.user_id, r["rank"]): r.post_hash for r in reps.top_posts_per_user(feed, 2).collect()}
    assert got == {(1, 1): "a", (1, 2): "b", (2, 1): "e", (2, 2): "d", (3, 1): "f", (9, 1): "h"}


def test_so_many_members_are_sampled_whatever_the_partitions(spark):
    members = spark.range(40).select(F.col("id").alias("user_id"), F.when(F.col("id") < 3, 0).otherwise(1).alias("cluster"))
    draws = [sorted(map(tuple, reps.sample_users(members.repartition(n), 5, 7).collect())) for n in (1, 6)]
    assert draws[0] == draws[1] and [sum(c == k for _, c in draws[0]) for k in (0, 1)] == [3, 5]
    assert draws[0] != sorted(map(tuple, reps.sample_users(members, 5, 8).collect()))


def test_author_vectors_are_means_and_coverage_counts_them(feed, tmp_path):
    vectors = stages.embed_users(feed.where("user_id <= 2 and post_hash in ('a', 'b', 'd')"), _letters(), str(tmp_path / "out"))
    got = {r.user_id: (np.round(r.embedding, 6).tolist(), r.embedded_posts) for r in vectors.collect()}
    assert got == {1: ([0.9, 0.3], 2), 2: ([0.0, 1.0], 1)}
    assert tuple(embedding.embedding_coverage(vectors).first()) == (2, 3, 2)


def test_counts_are_joined_by_author(spark):
    assigned = spark.createDataFrame([(7, 0), (5, 1), (6, 1)], "user_id long, cluster int")
    counts = spark.createDataFrame([(5, 50), (7, 70)], "user_id long, embedded_posts long")
    got = {r.user_id: (r.cluster, r.embedded_posts) for r in clustering.attach_counts(assigned, counts).collect()}
    assert got == {7: (0, 70), 5: (1, 50), 6: (1, 0)}


def test_cluster_sizes_with_a_null_label(spark):
    labels = spark.createDataFrame([(2,), (None,), (0,), (2,)], "cluster int")
    assert [tuple(r) for r in clustering.cluster_sizes(labels).collect()] == [(None, 1), (0, 1), (2, 2)]


def test_topic_shares(spark):
    # The labels are made up.  Cluster 2 has no topics because its labelling failed.
    assigned = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1), (5, 2)], "user_id long, cluster int")
    labelled = [("r", 0, [("tea", ""), ("milk", ""), ("tea", "again")], None), ("r", 1, [("tea", ""), (None, ""), ("", "")], None),
                ("r", 2, [("tea", "")], "failed")]
    parsed = spark.createDataFrame(labelled, "run_id string, cluster int, topics array<struct<label:string,explanation:string>>, error string")
    got = {r.label: (r.authors, r.share) for r in topics.topic_distribution(assigned, parsed).collect()}
    assert got == {"tea": (4, 0.8), "milk": (3, 0.6)}


def test_csv_files_read_back(spark, tmp_path):
    rows = [(1, 'said "hi", twice', [1, 2]), (2, "two\nlines", []), (3, None, None)]
    table = spark.createDataFrame(rows, "id int, text string, list array<int>").coalesce(1)
    sinks.write_csv(table, str(tmp_path / "csv"))
    with open(glob.glob(f"{tmp_path}/csv/part-*")[0], newline="", encoding="utf-8") as f:
        assert list(csv.reader(f)) == [["id", "text", "list"], ["1", 'said "hi", twice', "[1,2]"], ["2", "two\nlines", "[]"], ["3", "", ""]]
