import tracemalloc

import numpy as np
import pytest

from feedlens.operators import clustering, kmeans as km, silhouette
from feedlens.plans import jobs


def test_silhouette_on_a_line(spark):
    pts = spark.createDataFrame([(i, [float(x)], c) for i, (x, c) in enumerate(
        [(0, 0), (1, 0), (4, 1), (5, 1), (20, 2)])], "id long, vec array<double>, label int")
    p = silhouette.labelled_points(pts, "id", "vec", "label")
    r = silhouette.silhouette_score(p).first()
    assert r["silhouette_score"] == pytest.approx((2 * 7 / 9 + 2 * 5 / 7 + 0) / 5, abs=1e-6)


def test_silhouette_given_labels_value(spark, sf001):
    r = jobs.silhouette_given_labels(spark, sf001).first()
    assert r["silhouette_score"] == pytest.approx(-0.012707, abs=1e-6)


def test_best_k_smallest_among_ties():
    assert clustering.best_k_of({5: 0.3, 6: 0.4, 7: 0.4}) == 6


def _blobs(spark, seed=3):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0], [10, 0], [0, 10]], dtype=float)
    rows, truth = [], {}
    for i in range(150):
        c = i % 3
        rows.append((i, (centres[c] + rng.normal(0, 0.5, 2)).tolist()))
        truth[i] = c
    return spark.createDataFrame(rows, "id long, vec array<double>"), truth


def test_kmeans_recovers_blobs_and_is_a_fixed_point(spark):
    df, truth = _blobs(spark)
    assignments, centers, fit = clustering.kmeans(df, 3, id_col="id", vec_col="vec", n_init=3)
    a = {r["id"]: r["cluster"] for r in assignments.collect()}
    # Same partition as the truth (labels are numbered by smallest member id: 0, 1, 2 here).
    assert all(a[i] == truth[i] for i in truth)
    x = np.array([r["vec"] for r in df.orderBy("id").collect()])
    lab = np.array([a[i] for i in range(len(x))])
    c = fit.centers
    assert np.allclose(c, np.stack([x[lab == j].mean(axis=0) for j in range(3)]))
    assert (((x[:, None] - c[None]) ** 2).sum(-1).argmin(1) == lab).all()


def test_sweep_scores_and_best(spark):
    df, _ = _blobs(spark)
    table, fits = clustering.sweep_k(df, 2, 5, id_col="id", vec_col="vec", n_init=2)
    t = table.toPandas().set_index("k")
    assert t.is_best.sum() == 1 and t.index[t.is_best][0] == 3
    assert set(fits) == {2, 3, 4, 5}


def test_layout_equals_numpy(spark):
    x = np.random.default_rng(4).normal(size=(40, 3)) * [3, 1, 0.2]
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "user_id long, embedding array<double>")
    got = clustering.layout_pca(points).orderBy("user_id").toPandas()
    axes = np.linalg.svd(x - x.mean(0), full_matrices=False)[2][:2]
    axes *= np.sign(axes[[0, 1], np.abs(axes).argmax(1)])[:, None]
    assert np.allclose(got[["x", "y"]], (x - x.mean(0)) @ axes.T)


def test_layout_is_centred(spark, sf001):
    lay = jobs.layout_pca(spark, sf001).toPandas()
    assert abs(lay.x.mean()) < 1e-9 and abs(lay.y.mean()) < 1e-9


def test_estimate_is_exact_with_every_anchor(spark, sf001):
    est = jobs.silhouette_estimate(spark, sf001).first()
    assert est["anchors"] == est["points"] and not est["is_estimate"]
    assert est["silhouette_score"] == pytest.approx(-0.012707, abs=1e-6)


def test_uniform_is_stable():
    ids = np.arange(1000, dtype=np.int64)
    u1, u2 = km.uniform(ids, km._salt(1, 2)), km.uniform(ids, km._salt(1, 2))
    assert np.array_equal(u1, u2) and 0 < u1.min() and u1.max() < 1


def _numpy_kmeanspp_best(x, k, restarts, seed):
    """Plain greedy k-means++ seeding plus Lloyd, best cost of several restarts, all on one machine."""
    rng = np.random.default_rng(seed)
    trials = 2 + int(np.log(k))
    best = np.inf
    for _ in range(restarts):
        c = [x[rng.integers(len(x))]]
        d2 = ((x - c[0]) ** 2).sum(1)
        for _ in range(1, k):
            cand = rng.choice(len(x), size=trials, p=d2 / d2.sum())
            opts = [np.minimum(d2, ((x - x[i]) ** 2).sum(1)) for i in cand]
            j = int(np.argmin([o.sum() for o in opts]))
            c.append(x[cand[j]])
            d2 = opts[j]
        c = np.array(c)
        for _ in range(300):
            lab = ((x[:, None] - c[None]) ** 2).sum(-1).argmin(1)
            new = np.stack([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.array_equal(new, c):
                break
            c = new
        best = min(best, ((x - c[lab]) ** 2).sum())
    return best


def test_kmeans_cost_close_to_kmeanspp_restarts(spark, sf001):
    e = spark.read.parquet(f"{sf001}/embeddings.parquet").where("embedding is not null")
    x = np.array([r["embedding"] for r in e.orderBy("vec_id").collect()], dtype=float)
    _, _, fit = clustering.kmeans(e, 10, id_col="vec_id", vec_col="embedding")
    assert fit.converged
    assert fit.cost <= 1.01 * _numpy_kmeanspp_best(x, 10, 10, 42)


def test_partitions_do_not_change_a_fit(spark):
    df, _ = _blobs(spark, seed=5)
    few, many = (km.fit_many(km.prepare_points(df.repartition(n), "id", "vec"), [2, 3, 4], n_init=2) for n in (1, 9))
    for k in (2, 3, 4):
        assert np.allclose(few[k].restart_costs, many[k].restart_costs)
        assert np.allclose(few[k].centers, many[k].centers)


def test_blocks_do_not_change_silhouettes(spark):
    rng = np.random.default_rng(6)
    x, labels = rng.normal(size=(60, 3)), np.arange(60) % 4
    points = spark.createDataFrame([(i, v.tolist(), [int(c)]) for i, (v, c) in enumerate(zip(x, labels))],
                                   "id long, vec array<double>, labels array<int>")
    far = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    got = {r["id"]: r["s"] for r in silhouette.silhouette_values(points, block_size=7).collect()}
    for i, c in enumerate(labels):
        a = far[i, labels == c].sum() / ((labels == c).sum() - 1)
        b = min(far[i, labels == other].mean() for other in range(4) if other != c)
        assert got[i] == pytest.approx((b - a) / max(a, b))


def test_larger_tables_copy_no_point_more_often():
    few, many = (silhouette._blocks(n, silhouette.DEFAULT_BLOCK) for n in (10_000, 600_000))
    assert few == many


def test_sampled_anchors_score_as_among_all_points(spark):
    rng = np.random.default_rng(7)
    points = spark.createDataFrame([(i, v.tolist(), [i % 3, i % 2]) for i, v in enumerate(rng.normal(size=(50, 3)))],
                                   "id long, vec array<double>, labels array<int>")
    every, some = ({(r["labelling"], r["id"]): r["s"] for r in silhouette.silhouette_values(points, a, block_size=9).collect()}
                   for a in (None, points.where("id % 5 < 2")))
    assert len(every) == 100 and len(some) == 40
    assert all(every[k] == pytest.approx(s) for k, s in some.items())


def test_nearest_rows_are_found_in_little_memory():
    rng = np.random.default_rng(8)
    x, c = rng.normal(size=(4000, 8)), rng.normal(size=(3000, 8))
    want = km.sq_dist(x, c)
    tracemalloc.start()
    own, near = km.nearest(x, c)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (own == want.argmin(axis=1)).all() and np.allclose(near, want.min(axis=1))
    assert peak < want.nbytes / 4


def test_empty_cluster_is_reseeded(spark):
    # Four copies of two points and k = 3: seeding repeats a centre, Lloyd must refill the empty cluster.
    rows = [(i, [0.0, 0.0]) for i in range(4)] + [(10 + i, [1.0, 0.0]) for i in range(4)] + [(20, [5.0, 5.0])]
    df = spark.createDataFrame(rows, "id long, vec array<double>")
    assignments, _, fit = clustering.kmeans(df, 3, id_col="id", vec_col="vec", n_init=2)
    sizes = sorted(r["count"] for r in assignments.groupBy("cluster").count().collect())
    assert sizes == [1, 4, 4] and fit.cost == pytest.approx(0.0)


def test_kmeans_fixed_k_output_is_a_numbered_fixed_point(spark, sf001):
    out = jobs.kmeans_fixed_k(spark, sf001).toPandas().sort_values("user_id")
    vec = jobs.user_vectors_from_stored(spark, sf001).toPandas().set_index("user_id")
    x = np.stack(vec.loc[out.user_id, "embedding"].to_numpy()).astype(float)
    lab = out.cluster.to_numpy()
    k = lab.max() + 1
    centres = np.stack([np.array(out.center[lab == j].iloc[0]) for j in range(k)])
    # Every cluster is non-empty and its centre is the mean of its members.
    assert sorted(set(lab)) == list(range(k))
    assert np.allclose(centres, np.stack([x[lab == j].mean(axis=0) for j in range(k)]))
    # Every point sits in the cluster of its nearest centre (distances by plain differences).
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    assert (d.argmin(axis=1) == lab).all()
    # Clusters are numbered by their smallest member id.
    firsts = [out.user_id[lab == j].min() for j in range(k)]
    assert firsts == sorted(firsts)


def test_equal_points_in_two_clusters_score_zero(spark):
    rng = np.random.default_rng(3)
    same = [float(v) for v in rng.normal(size=24)]
    pts = spark.createDataFrame([(i, same, i % 2) for i in range(8)], "id long, vec array<double>, label int")
    r = silhouette.silhouette_score(silhouette.labelled_points(pts, "id", "vec", "label")).first()
    assert (r["silhouette_score"], r["points"], r["clusters"]) == (0.0, 8, 2)


def test_an_empty_table_has_one_row_without_a_score(spark):
    pts = spark.createDataFrame([], "id long, vec array<double>, label int")
    rows = silhouette.silhouette_score(silhouette.labelled_points(pts, "id", "vec", "label")).collect()
    assert [(r["silhouette_score"], r["points"], r["clusters"]) for r in rows] == [(None, 0, 0)]


def blobs(spark, n, centres, seed=5):
    rng = np.random.default_rng(seed)
    vecs = [(i, [float(v) for v in rng.normal(size=3) * 0.1 + 5 * (i % centres)]) for i in range(n)]
    return spark.createDataFrame(vecs, "user_id long, embedding array<double>")


def test_estimated_silhouettes_find_the_same_k(spark):
    table, _ = clustering.sweep_k(blobs(spark, 120, 3), 2, 5, n_init=3, max_anchors=40)
    assert [r["k"] for r in table.where("is_best").collect()] == [3]


def test_everyone_joins_the_nearest_fitted_cluster(spark):
    everyone = blobs(spark, 40, 2)
    placed = clustering.place_all(everyone, everyone.where("user_id < 10"), 2).toPandas().set_index("user_id")
    assert len(placed) == 40 and placed.fitted.sum() == 10
    vecs = {r.user_id: np.array(r.embedding) for r in everyone.collect()}
    centres = [np.mean([vecs[u] for u in range(10) if placed.cluster[u] == c], axis=0) for c in (0, 1)]
    for user, row in placed.iterrows():
        away = [np.linalg.norm(vecs[user] - c) for c in centres]
        assert row.cluster == np.argmin(away) and row.distance == pytest.approx(min(away))


def test_vectors_that_are_not_stored_can_be_swept_and_clustered(spark, sf0001):
    scores = jobs.sweep_k(spark, sf0001).toPandas()
    assert len(scores) and scores.is_best.sum() == 1 and scores.silhouette_score.notna().all()
    users = jobs.cluster_users(spark, sf0001).toPandas()
    assert users.cluster.nunique() == scores.k[scores.is_best].iloc[0] and users.user_id.is_unique


def test_no_points_give_no_clusters(spark):
    nobody = spark.createDataFrame([], "user_id long, embedding array<double>")
    assignments, centers, _ = clustering.kmeans(nobody, 0)
    assert assignments.count() == centers.count() == 0
    someone = spark.createDataFrame([(1, [0.5, 1.0])], "user_id long, embedding array<double>")
    assert clustering.place_all(someone, nobody, 0).count() == 0


def test_candidates_are_different_points_that_stand_for_all(spark):
    # Half of 6,000 points are equal; the others are all different.
    rng = np.random.default_rng(2)
    x = np.vstack([np.zeros((3000, 2)), rng.normal(size=(3000, 2))])
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vec array<double>")
    drawn, weights = km._Runner(points.persist(), 2, 7).candidates()
    assert len(np.unique(drawn, axis=0)) == len(drawn) <= km.SEEDING_PASSES * km.DRAWN_PER_PASS
    assert weights.sum() == 6000 and weights[(drawn == 0).all(axis=1)].sum() >= 3000
