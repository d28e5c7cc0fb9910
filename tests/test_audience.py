import numpy as np

from feedlens.operators import influence
from feedlens.plans import jobs

from helpers import duck

# Exact values of every period; targets with their share of the period's keyed reactions.
PERIODS = """
WITH p AS (SELECT DATE '2021-01-01' + (Timestamp // 86400)::INT AS day, Fid FROM casts WHERE Timestamp IS NOT NULL),
r AS (SELECT DATE '2021-01-01' + (Timestamp // 86400)::INT AS day, Fid,
             lower(trim(substr(TargetCastId, instr(TargetCastId, ':') + 1))) AS target FROM reactions WHERE Timestamp IS NOT NULL),
ends AS (SELECT day, days FROM (SELECT day FROM p UNION SELECT day FROM r), (SELECT unnest([1, 7, 28]) AS days)),
hits AS (SELECT e.day, e.days, target, count(*) AS n FROM ends e JOIN r ON r.day BETWEEN e.day - e.days + 1 AND e.day GROUP BY ALL),
shares AS (SELECT day, days, target, n / sum(n) OVER (PARTITION BY day, days) AS share FROM hits WHERE target IS NOT NULL),
near AS (SELECT day, days, list(target) FILTER (share >= 0.05) AS must, list(target) FILTER (share >= 0.04) AS may FROM shares GROUP BY ALL),
written AS (SELECT e.day, e.days, count(*) AS posts, count(DISTINCT Fid) AS authors
            FROM ends e JOIN p ON p.day BETWEEN e.day - e.days + 1 AND e.day GROUP BY ALL),
drawn AS (SELECT e.day, e.days, count(*) AS reactions, count(DISTINCT Fid) AS reactors
          FROM ends e JOIN r ON r.day BETWEEN e.day - e.days + 1 AND e.day GROUP BY ALL)
SELECT day, days, coalesce(posts, 0) AS posts, coalesce(reactions, 0) AS reactions, coalesce(authors, 0) AS authors,
       coalesce(reactors, 0) AS reactors, must, may
FROM ends LEFT JOIN written USING (day, days) LEFT JOIN drawn USING (day, days) LEFT JOIN near USING (day, days)
"""


def test_periods_from_daily_summaries(spark, sf001):
    got = {(r.day, r.days): r for r in jobs.audience_over_time(spark, sf001).collect()}
    want = duck(sf001, PERIODS)
    assert len(got) == len(want) > 0
    close = {"authors": 0, "reactors": 0}
    for w in want.itertuples():
        g = got[w.day.date(), w.days]
        assert (g.posts, g.reactions) == (w.posts, w.reactions)
        must, may = (set(x) if isinstance(x, (list, np.ndarray)) else set() for x in (w.must, w.may))
        assert must <= set(g.hot_targets) <= may and len(set(g.hot_targets)) == len(g.hot_targets)
        for c in close:
            close[c] += abs(g[c] - getattr(w, c)) <= 0.05 * getattr(w, c)
    assert min(close.values()) >= 0.95 * len(want)


def test_influence_solves_its_equation(spark, tmp_path):
    # Account 9 gives and receives nothing back, 5 only receives, and 1 to 3 form a loop.
    links = [(1, 2, 4), (2, 3, 1), (3, 1, 2), (1, 5, 1), (9, 1, 3), (9, 5, 3)]
    got = {r.user_id: r for r in influence.influence(
        spark.createDataFrame(links, "giver long, user_id long, weight long"), str(tmp_path / "links")).collect()}
    ids = [1, 2, 3, 5, 9]
    weights = np.zeros((5, 5))
    for giver, user, weight in links:
        weights[ids.index(user), ids.index(giver)] = weight
    given = weights.sum(0)
    passed = np.where(given > 0, weights / np.maximum(given, 1), 0.2)
    exact = np.linalg.solve(np.eye(5) - 0.85 * passed, np.full(5, 0.03))
    assert np.allclose([got[i].influence for i in ids], exact, rtol=1e-7)
    assert [got[i].received for i in ids] == [5, 4, 1, 4, 0]


def test_influence_counts_weighted_engagement_of_others(spark):
    posts = spark.createDataFrame([(1, "0xA", "t", 1, None), (2, "0xb", "t", 2, "1:0xa"), (1, "0xc", "t", 3, "0xa")],
                                  "Fid long, Hash string, Text string, Timestamp long, ParentCastId string")
    reactions = spark.createDataFrame([(2, "0xa", "Like"), (2, "0xa", "Recast"), (1, "0xb", "Like"), (1, "0xa", "Like"), (None, "0xa", "Like"),
                                       (3, "0xa", "Wow"), (3, "0xz", "Like")], "Fid long, TargetCastId string, ReactionType string")
    assert {tuple(r) for r in influence.engagement_links(posts, reactions).collect()} == {(2, 1, 9), (1, 2, 1)}
