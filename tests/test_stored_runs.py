import random
import re

import pandas as pd
import pytest

from feedlens.operators import stored_runs, threads
from feedlens.plans import jobs
from feedlens.plans.reference_sql import reference_sql

from helpers import duck, rows

POSTS = "Fid long, Hash string, Text string, Timestamp long, ParentCastId string"
RUNS = "run_date string, user_id long, cluster int"


@pytest.mark.parametrize("name", ["cluster_drift", "cluster_interactions", "topic_label_agreement", "topic_reach"])
def test_reports_match_their_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).toPandas()
    for day in (c for c in got if c.endswith("_date")):
        got[day] = pd.to_datetime(got[day])
    want = duck(sf001, reference_sql(name))
    assert len(got) and rows(got) == rows(want[list(got.columns)])


def test_near_labels_are_those_of_all_pairs(spark):
    rng = random.Random(5)
    labels = {"".join(rng.choices("ab c", k=rng.randint(1, 9))) for _ in range(600)} | {"bike ride", "bike rides", "é", "\U0001F600 fun"}

    def pieces(x):
        return {f" {x} "[i:i + 3] for i in range(len(x))}

    want = {(a, b) for a in labels for b in labels
            if a != b and 5 * len(pieces(a) & pieces(b)) >= 3 * len(pieces(a) | pieces(b))}
    got = stored_runs.near_labels(spark.createDataFrame([(x,) for x in labels], "label string")).collect()
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want


def test_near_labels_meet_across_blocks(spark):
    # All labels share the pieces of one word, so more of them meet on a piece than a block holds.
    labels = spark.createDataFrame([(f"photography {a}{b}",) for a in "abcdefgh" for b in "abcdefgh"], "label string")
    got = stored_runs.near_labels(labels, block_size=10).collect()
    assert len(got) == len(set(got)) == 64 * 63


def test_keywords_are_shares_of_members_against_the_rest(spark):
    posts = spark.createDataFrame([
        (1, "0x1", "Bikes are great fun, bikes!", 1, None), (1, "0x2", "bikes again and again", 2, None),
        (2, "0x3", "great bikes for everyone", 3, None), (3, "0x4", "great soup today https://bikes.example", 4, None),
        (4, "0x5", "bikes", 5, None), (None, "0x6", "soup soup soup soup", 6, None)], POSTS)
    runs = spark.createDataFrame([("a", 1, 0), ("a", 1, 0), ("a", 2, 0), ("a", 3, 1), ("a", 4, 1), ("b", 3, 5)], RUNS)
    got = {(r.run_date, r.cluster, r.word): (r.authors, r.score)
           for r in stored_runs.cluster_keywords(posts, runs, n=50).collect()}
    assert got["a", 0, "bikes"] == (2, 1.0)
    assert got["a", 0, "great"] == (2, 0.5)
    assert got["a", 1, "soup"] == (1, 0.5)
    assert ("a", 1, "great") not in got
    assert got["b", 5, "great"] == (1, 1.0)
    best = stored_runs.cluster_keywords(posts, runs, n=1).where("run_date = 'a' and cluster = 0").collect()
    assert [(r["rank"], r.word) for r in best] == [(1, "bikes")]


def threads_by_walking(posts):
    """Every thread, found by following each post's parents one by one."""
    key = lambda ref: re.sub("^[^:]*:", "", ref).strip().lower()
    parent, by_key = {}, {}
    for fid, post, _, at, ref in posts:
        k = post.strip().lower()
        by_key.setdefault(k, []).append((fid, at))
        if ref and key(ref):
            parent[k] = min(parent.get(k, key(ref)), key(ref))
    for k in list(parent):
        seen = [k]
        while parent.get(seen[-1]) is not None and parent[seen[-1]] not in seen:
            seen.append(parent[seen[-1]])
        back = parent.get(seen[-1])
        if back is not None:
            del parent[min(seen[seen.index(back):])]
    found = {}
    for k in by_key:
        root, depth = k, 0
        while root in parent:
            root, depth = parent[root], depth + 1
        found.setdefault(root, []).append((k, depth))
    out = set()
    for root, members in found.items():
        if max(d for _, d in members):
            authors = {f for k, _ in members for f, _ in by_key[k] if f is not None}
            out.add((root, root in by_key, len(members), len(authors), max(d for _, d in members)))
    return out


def test_threads_of_any_depth_and_loops(spark, tmp_path):
    posts = [(i % 3, f"0xa{i:02}", "t", i, f"1:0xA{i - 1:02}" if i else None) for i in range(21)]
    posts += [(9, "0xb1", "t", 5, "0xgone"), (9, " 0XB1 ", "t", 4, "0xlater"), (None, "0xb2", "t", 6, "0xb1")]
    # A loop of three with a tail of two, a post that answers itself, and one without answers.
    posts += [(1, "0xc3", "t", 1, "0xc1"), (2, "0xc1", "t", 2, "0xc2"), (3, "0xc2", "t", 3, "0xc3"),
              (4, "0xc0", "t", 4, "0xc2"), (5, "0xbz", "t", 5, "0xc0"),
              (6, "0xd", "t", 6, "0xd"), (7, "0xe", "t", 7, "")]
    got = threads.reply_threads(spark.createDataFrame(posts, POSTS), str(tmp_path / "threads")).collect()
    assert {tuple(r)[:5] for r in got} == threads_by_walking(posts)
    assert len(got) == 3
    assert {r.root_key: (r.last_post - r.first_post).seconds for r in got}["0xa00"] == 20


def test_threads_of_a_feed(spark, sf0001):
    got = jobs.reply_threads(spark, sf0001).collect()
    posts = duck(sf0001, "SELECT Fid, Hash, Text, Timestamp, ParentCastId FROM casts").astype(object)
    posts = posts.where(posts.notna(), None).itertuples(index=False, name=None)
    assert {tuple(r)[:5] for r in got} == threads_by_walking(list(posts))
