"""Euclidean k-means on Spark, many models per pass.

Choosing k means fitting every k in a range with several seeded restarts.
Rather than one MLlib fit per (k, restart), all models advance together: each
pass over the points is one ``mapInPandas`` that evaluates every model on the
Arrow batches of a partition and emits per-model partial results once per
partition, which a ``groupBy`` combines.  The driver only keeps the centres and
the combined results (models x k x width numbers, bounded by the parameters,
never by the number of points) and broadcasts the centres.

Seeding oversamples: a fixed number of passes, however large k is, draws
distinct points with probability proportional to their squared distance from
those drawn before, and a last one counts the points nearest to each.  All
restarts of every k run on these weighted candidates, one model to a task, by
greedy k-means++ and Lloyd's iterations.  Only the best restarts of each k go
on to passes over all points, until the assignment stops changing.  That makes
the result a fixed point: every point sits in the cluster of its nearest
centre and every centre is the mean of its members.  An empty cluster is
re-seeded with the point farthest from its centre.  Clusters are finally
numbered by their smallest member id.

Draws use an exponential race keyed by a hash of (seed, pass, point id), so
they do not depend on partitioning.  A table with no more different points
than candidates is seeded exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.session import ship_code

# Lloyd passes after which a fit is given up with an error; a fixed point comes far earlier.
MAX_PASSES = 10_000
# Seeding passes, and the different points that each adds to the candidates.
SEEDING_PASSES = 3
DRAWN_PER_PASS = 1000
# Restarts of each k that go on to passes over all points.
FINALISTS = 2
LOCAL_STEPS = 300

_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)
_ROWS_PER_CHUNK = 2048
_PAIRS_PER_CHUNK = 1 << 16


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(30))
    x = x * _M2
    x = x ^ (x >> np.uint64(27))
    x = x * _M3
    return x ^ (x >> np.uint64(31))


def _salt(*parts: int) -> np.uint64:
    h = np.uint64(0x243F6A8885A308D3)
    with np.errstate(over="ignore"):
        for p in parts:
            h = _mix(np.array([h ^ (np.uint64(p & 0xFFFFFFFFFFFFFFFF) * _M1)], dtype=np.uint64))[0]
    return h


def uniform(ids: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Uniform numbers in (0, 1) from point ids and a salt, the same on every machine."""
    with np.errstate(over="ignore"):
        x = _mix(ids.astype(np.int64).view(np.uint64) * _M1 ^ salt)
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def sq_dist(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances (rows of x against rows of c), in row chunks.

    Uses |x|^2 - 2 x.c + |c|^2 with one matrix product per chunk.  Where that
    would be mostly rounding error, the rows are subtracted instead, so equal
    rows are exactly 0 apart; ties still go to the lower centre number.
    """
    out = np.empty((x.shape[0], c.shape[0]), dtype=np.float64)
    cc = np.einsum("ij,ij->i", c, c)
    for s in range(0, x.shape[0], _ROWS_PER_CHUNK):
        xs = x[s:s + _ROWS_PER_CHUNK]
        scale = np.einsum("ij,ij->i", xs, xs)[:, None] + cc[None, :]
        d = np.matmul(xs, c.T, out=out[s:s + _ROWS_PER_CHUNK])
        d *= 2.0
        np.subtract(scale, d, out=d)
        scale *= 1e-6
        near = np.flatnonzero(d <= scale)
        for pairs in np.split(near, range(_PAIRS_PER_CHUNK, len(near), _PAIRS_PER_CHUNK)):
            i, j = np.divmod(pairs, len(c))
            d[i, j] = ((xs[i] - c[j]) ** 2).sum(axis=1)
    return out


def nearest(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of x the number of the nearest row of c and its squared distance.

    Distances are held for a few rows at a time only, however many rows either side has.
    """
    own, near = np.empty(len(x), np.int64), np.empty(len(x))
    step = max(1, _PAIRS_PER_CHUNK * 4 // len(c))
    for s in range(0, len(x), step):
        dist = sq_dist(x[s:s + step], c)
        own[s:s + step] = dist.argmin(axis=1)
        near[s:s + step] = dist.min(axis=1)
    return own, near


def cluster_sums(x: np.ndarray, a: np.ndarray, k: int) -> np.ndarray:
    """Coordinate sums per cluster (k x width) for assignment ``a``."""
    onehot = np.zeros((len(a), k))
    onehot[np.arange(len(a)), a] = 1.0
    return onehot.T @ x


def _batch_arrays(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    ids = pdf["id"].to_numpy(dtype=np.int64)
    x = np.stack(pdf["vec"].to_numpy()).astype(np.float64) if len(pdf) else np.zeros((0, 0))
    return ids, x


@dataclass
class _Model:
    k: int
    restart: int
    centers: np.ndarray
    prev: np.ndarray | None = None
    converged: bool = False
    iterations: int = 0
    cost: float = math.inf
    min_ids: np.ndarray | None = None


@dataclass
class KMeansFit:
    """A fitted model: centres numbered by smallest member id, and its cost."""
    k: int
    centers: np.ndarray
    cost: float
    iterations: int
    converged: bool
    restart: int
    restart_costs: list[float] = field(default_factory=list)


def prepare_points(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Points as (id long, vec array<double>), with null ids or vectors removed."""
    return (df.where(F.col(id_col).isNotNull() & F.col(vec_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(vec_col, lambda v: v.cast("double")).alias("vec")))


def weighted_fit(x: np.ndarray, weights: np.ndarray, k: int, seed: Sequence[int]) -> tuple[float, np.ndarray]:
    """Cost and centres of one k-means restart over different points ``x`` that count ``weights`` times each."""
    rng = np.random.default_rng(seed)
    centers = x[rng.choice(len(x), 1, p=weights / weights.sum())]
    near = sq_dist(x, centers)[:, 0]
    while len(centers) < k:
        share = weights * near
        drawn = rng.choice(len(x), 2 + int(math.log(k)), p=share / share.sum())
        after = np.minimum(near[:, None], sq_dist(x, x[drawn]))
        best = int((weights @ after).argmin())
        centers, near = np.vstack([centers, x[drawn[best]]]), after[:, best]
    before = None
    for _ in range(LOCAL_STEPS):
        dist = sq_dist(x, centers)
        own = dist.argmin(axis=1)
        near = dist[np.arange(len(x)), own]
        if before is not None and np.array_equal(own, before):
            break
        before = own
        count = np.bincount(own, weights, k)
        filled = count > 0
        centers[filled] = cluster_sums(x * weights[:, None], own, k)[filled] / count[filled][:, None]
        for empty, far in zip(np.flatnonzero(~filled), np.argsort(-near, kind="stable"), strict=False):
            centers[empty] = x[far]
    return float(weights @ near), centers


class _Runner:
    """Runs passes over persisted points for a set of models."""

    def __init__(self, points: DataFrame, width: int, seed: int):
        self.points = points
        self.spark = points.sparkSession
        ship_code(self.spark)
        self.width = width
        self.seed = seed

    def _run(self, fn, schema: T.StructType | str, keys: list[str], aggs: list, flat: list[str]) -> pd.DataFrame:
        """Run ``fn`` over the points and return its partial rows, combined by ``keys``."""
        return self.points.mapInPandas(fn, schema).groupBy(*keys).agg(*aggs).select(*keys, *flat).toPandas()

    # -- seeding -----------------------------------------------------------------

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Different points spread over the data, and the number of points nearest to each."""
        chosen = np.zeros((0, self.width))
        for turn in range(SEEDING_PASSES):
            bc, salt = self.spark.sparkContext.broadcast(chosen), _salt(self.seed, turn)

            def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                # The partition's best draws are kept over its batches and emitted once.
                best = pd.DataFrame({"key": np.zeros(0), "vec": []})
                for pdf in batches:
                    if pdf.empty:
                        continue
                    ids, x = _batch_arrays(pdf)
                    far = nearest(x, bc.value)[1] if len(bc.value) else np.ones(len(ids))
                    with np.errstate(divide="ignore"):
                        key = -np.log(uniform(ids, salt)) / far
                    # Of equal points the first key counts, so many copies are as likely to be drawn as their number says.
                    order = np.flatnonzero(np.isfinite(key))
                    order = order[np.argsort(key[order], kind="stable")]
                    _, first = np.unique(x[order], axis=0, return_index=True)
                    order = order[np.sort(first)[:DRAWN_PER_PASS]]
                    best = pd.concat([best, pd.DataFrame({"key": key[order], "vec": x[order].tolist()})]).sort_values("key")
                    best = best[~best["vec"].map(tuple).duplicated()].head(DRAWN_PER_PASS)
                if len(best):
                    yield best

            keys = self.points.mapInPandas(drawn, "key double, vec array<double>").groupBy("vec").agg(F.min("key").alias("key"))
            new = keys.orderBy("key", "vec").limit(DRAWN_PER_PASS).toPandas()["vec"]
            bc.unpersist()
            if not len(new):
                break
            chosen = np.vstack([chosen, np.stack(new.to_numpy())])
        bc = self.spark.sparkContext.broadcast(chosen)

        def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            n = np.zeros(len(bc.value), np.int64)
            for pdf in batches:
                if len(pdf):
                    n += np.bincount(nearest(_batch_arrays(pdf)[1], bc.value)[0], minlength=len(n))
            yield pd.DataFrame({"candidate": np.flatnonzero(n), "n": n[n > 0]})

        got = self._run(counted, "candidate int, n long", ["candidate"], [F.sum("n").alias("n")], ["n"]).sort_values("candidate")
        bc.unpersist()
        return chosen[got["candidate"].to_numpy()], got["n"].to_numpy(np.float64)

    def seeded_models(self, ks: Sequence[int], n_init: int, x: np.ndarray, weights: np.ndarray) -> dict[int, _Model]:
        """The best restarts of each k over the weighted candidates."""
        runs = [(k, restart) for k in ks for restart in range(n_init)]
        bc, seed = self.spark.sparkContext.broadcast((x, weights)), self.seed

        def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                for run in pdf["id"]:
                    k, restart = runs[run]
                    cost, centers = weighted_fit(*bc.value, k, (seed & 0xFFFFFFFF, k, restart))
                    yield pd.DataFrame({"k": [k], "cost": cost, "restart": restart, "centers": [centers.ravel().tolist()]})

        got = (self.spark.range(0, len(runs), 1, min(len(runs), 4 * self.spark.sparkContext.defaultParallelism))
               .mapInPandas(fitted, "k int, cost double, restart int, centers array<double>").toPandas())
        bc.unpersist()
        best = got.sort_values(["k", "cost", "restart"]).groupby("k").head(FINALISTS)
        return {i: _Model(k=int(k), restart=int(r), centers=np.array(c).reshape(int(k), self.width))
                for i, (k, r, c) in enumerate(zip(best["k"], best["restart"], best["centers"], strict=True))}

    # -- Lloyd -------------------------------------------------------------------

    def lloyd_pass(self, models: dict[int, _Model]) -> pd.DataFrame:
        """One assignment pass for every model, reduced to a few rows per model and cluster.

        Partial results leave each batch in long form, one number per row:
        for cluster j >= 0, ``dim`` 0..width-1 carries the coordinate sums and
        ``dim`` -1 the member count (with the smallest member id in ``lo``);
        cluster -1 carries the changed assignments (``dim`` -1), the cost
        (``dim`` -2) and the largest distance of a point to its centre (``hi``).
        Three primitive aggregates combine them map-side and after the shuffle.
        """
        state = {m: (md.centers, md.prev) for m, md in models.items()}
        bc = self.spark.sparkContext.broadcast(state)
        d = self.width
        no_id = np.iinfo(np.int64).max

        def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # Partials are combined over all batches of the partition and emitted once.
            st = bc.value
            acc: dict[int, list] = {}
            for pdf in batches:
                if pdf.empty:
                    continue
                ids, x = _batch_arrays(pdf)
                for m, (c, prev) in st.items():
                    dist = sq_dist(x, c)
                    a = dist.argmin(axis=1)
                    best = dist[np.arange(len(a)), a]
                    changed = len(a) if prev is None else int((sq_dist(x, prev).argmin(axis=1) != a).sum())
                    k = len(c)
                    mins = np.full(k, no_id, dtype=np.int64)
                    np.minimum.at(mins, a, ids)
                    part = [np.bincount(a, minlength=k), cluster_sums(x, a, k), mins, changed,
                            float(best.sum()), float(best.max())]
                    if m not in acc:
                        acc[m] = part
                    else:
                        q = acc[m]
                        acc[m] = [q[0] + part[0], q[1] + part[1], np.minimum(q[2], part[2]), q[3] + part[3],
                                  q[4] + part[4], max(q[5], part[5])]
            parts = []
            for m, (cnt, sums, mins, changed, cost, far_d) in acc.items():
                used = np.nonzero(cnt)[0]
                nu = len(used)
                parts.append(pd.DataFrame({
                    "model": np.full(nu * (d + 1), m, dtype=np.int32),
                    "cluster": np.repeat(used, d + 1).astype(np.int32),
                    "dim": np.tile(np.arange(-1, d, dtype=np.int32), nu),
                    "val": np.column_stack([cnt[used].astype(np.float64), sums[used]]).ravel(),
                    "lo": np.column_stack([mins[used], np.full((nu, d), no_id)]).ravel(),
                    "hi": 0.0}))
                parts.append(pd.DataFrame({"model": np.int32(m), "cluster": np.int32(-1),
                                           "dim": np.array([-1, -2], dtype=np.int32),
                                           "val": [float(changed), cost], "lo": no_id, "hi": far_d}))
            if parts:
                yield pd.concat(parts, ignore_index=True)

        schema = "model int, cluster int, dim int, val double, lo long, hi double"
        keys = ["model", "cluster", "dim"]
        got = self._run(fn, schema, keys, [F.sum("val").alias("val"), F.min("lo").alias("lo"),
                                           F.max("hi").alias("hi")], ["val", "lo", "hi"])
        bc.unpersist()
        return got

    def farthest(self, models: dict[int, tuple[np.ndarray, float]]) -> dict[int, np.ndarray]:
        """For each model, the point at the given largest distance from its centre (smallest id on ties)."""
        bc = self.spark.sparkContext.broadcast(models)

        def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            st = bc.value
            for pdf in batches:
                if pdf.empty:
                    continue
                ids, x = _batch_arrays(pdf)
                rows = []
                for m, (c, far_d) in st.items():
                    best = sq_dist(x, c).min(axis=1)
                    hit = np.nonzero(best >= far_d)[0]
                    if len(hit):
                        i = hit[np.argmin(ids[hit])]
                        rows.append((m, int(ids[i]), x[i].tolist()))
                yield pd.DataFrame(rows, columns=["model", "id", "vec"])

        got = (self.points.mapInPandas(fn, "model int, id long, vec array<double>")
               .groupBy("model").agg(F.min(F.struct("id", "vec")).alias("p")).collect())
        bc.unpersist()
        return {r["model"]: np.array(r["p"]["vec"], dtype=np.float64) for r in got}

    def iterate(self, models: dict[int, _Model], max_iter: int) -> None:
        d = self.width
        for _ in range(max_iter):
            active = {m: md for m, md in models.items() if not md.converged}
            if not active:
                return
            got = self.lloyd_pass(active)
            by_model = {int(m): g for m, g in got.groupby("model")}
            reseed: dict[int, tuple[np.ndarray, float]] = {}
            pending: dict[int, tuple[np.ndarray, int]] = {}
            for m, md in active.items():
                rows = by_model[m]
                head = rows[rows["cluster"] < 0].set_index("dim")
                body = rows[rows["cluster"] >= 0]
                k = len(md.centers)
                sums = np.zeros((k, d))
                counts = np.zeros(k)
                mins = np.full(k, np.iinfo(np.int64).max, dtype=np.int64)
                cl, dm = body["cluster"].to_numpy(), body["dim"].to_numpy()
                coord = dm >= 0
                sums[cl[coord], dm[coord]] = body["val"].to_numpy()[coord]
                counts[cl[~coord]] = body["val"].to_numpy()[~coord]
                mins[cl[~coord]] = body["lo"].to_numpy()[~coord]
                empty = np.nonzero(counts == 0)[0]
                md.iterations += 1
                md.cost = float(head.at[-2, "val"])
                if head.at[-1, "val"] == 0 and len(empty) == 0 and md.prev is not None:
                    md.converged = True
                    md.min_ids = mins
                    continue
                new = md.centers.copy()
                filled = counts > 0
                new[filled] = sums[filled] / counts[filled][:, None]
                if len(empty):
                    # An empty cluster restarts at the point farthest from its centre.
                    reseed[m] = (md.centers, float(head.at[-1, "hi"]))
                    pending[m] = (new, int(empty[0]))
                md.prev, md.centers = md.centers, new
                md.min_ids = None
            if reseed:
                for m, v in self.farthest(reseed).items():
                    new, j = pending[m]
                    new[j] = v
        if any(not md.converged for md in models.values()):
            raise RuntimeError(f"k-means reached no fixed point in {max_iter} passes")


def _renumber(md: _Model) -> np.ndarray:
    order = np.argsort(md.min_ids, kind="stable") if md.min_ids is not None else np.arange(len(md.centers))
    return md.centers[order]


def fit_many(points: DataFrame, ks: Sequence[int], n_init: int = 10, seed: int = 42,
             max_iter: int = MAX_PASSES) -> dict[int, KMeansFit]:
    """Fit k-means for every k in ``ks`` with ``n_init`` restarts each; keep the cheapest per k.

    ``points`` has columns ``id`` (long) and ``vec`` (array<double>), e.g. from
    :func:`prepare_points`; it is persisted for the duration of the fit.  No
    points give fits without centres.
    """
    points = points.persist()
    spread = points
    try:
        stats = points.agg(F.count(F.lit(1)).alias("n"), F.min(F.size("vec")).alias("lo"),
                           F.max(F.size("vec")).alias("hi")).first()
        n, width = stats["n"], stats["lo"]
        if n == 0:
            return {k: KMeansFit(k=k, centers=np.zeros((0, 0)), cost=0.0, iterations=0, converged=True, restart=0) for k in ks}
        if width != stats["hi"]:
            raise ValueError(f"points have widths {width} to {stats['hi']}")
        for k in ks:
            if not 1 <= k <= n:
                raise ValueError(f"k={k} needs between 1 and {n} points")
        spread = spread_points(points)
        runner = _Runner(spread, width, seed)
        x, weights = runner.candidates()
        if len(x) < max(ks):
            raise ValueError(f"{len(x)} different points can't form {max(ks)} clusters")
        models = runner.seeded_models(ks, n_init, x, weights)
        runner.iterate(models, max_iter)
        fits: dict[int, KMeansFit] = {}
        for k in ks:
            cands = [md for md in models.values() if md.k == k]
            best = min(cands, key=lambda md: (not md.converged, md.cost))
            fits[k] = KMeansFit(k=k, centers=_renumber(best), cost=best.cost, iterations=best.iterations,
                                converged=best.converged, restart=best.restart,
                                restart_costs=[md.cost for md in cands])
        return fits
    finally:
        if spread is not points:
            spread.unpersist()
        points.unpersist()


def spread_points(points: DataFrame) -> DataFrame:
    """``points`` (already persisted) in at least as many partitions as the cluster has cores.

    The spread copy is persisted; the caller unpersists it.
    """
    cores = points.sparkSession.sparkContext.defaultParallelism
    return points if points.rdd.getNumPartitions() >= cores else points.repartition(cores, "id").persist()


def assign(points: DataFrame, fits: Sequence[KMeansFit]) -> DataFrame:
    """Nearest centre of each point under each fit: (id, k, cluster, dist2); ties go to the lower number."""
    spark = points.sparkSession
    ship_code(spark)
    bc = spark.sparkContext.broadcast([(f.k, f.centers) for f in fits])

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            ids, x = _batch_arrays(pdf)
            parts = []
            for k, c in bc.value:
                if not len(c):
                    continue
                dist = sq_dist(x, c)
                a = dist.argmin(axis=1)
                parts.append(pd.DataFrame({"id": ids, "k": k, "cluster": a.astype(np.int32),
                                           "dist2": dist[np.arange(len(a)), a]}))
            if parts:
                yield pd.concat(parts, ignore_index=True)

    schema = "id long, k int, cluster int, dist2 double"
    return points.mapInPandas(fn, schema)


def assign_labels(points: DataFrame, fits: Sequence[KMeansFit]) -> DataFrame:
    """Each point with its nearest-centre label under every fit: (id, vec, labels array<int>), in fit order.

    One narrow pass: no shuffle, no join back to the points.
    """
    spark = points.sparkSession
    ship_code(spark)
    bc = spark.sparkContext.broadcast([f.centers for f in fits])

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            ids, x = _batch_arrays(pdf)
            labels = np.stack([sq_dist(x, c).argmin(axis=1) for c in bc.value], axis=1).astype(np.int32)
            yield pd.DataFrame({"id": ids, "vec": pdf["vec"], "labels": list(labels)})

    return points.mapInPandas(fn, "id long, vec array<double>, labels array<int>")


def centers_frame(spark, fit: KMeansFit) -> DataFrame:
    """Centres of a fit as (cluster int, center array<double>); k rows."""
    rows = [(j, [float(v) for v in c]) for j, c in enumerate(fit.centers)]
    return spark.createDataFrame(rows, "cluster int, center array<double>")
