"""The nearest other points of every point, by an index of cells.

Equal vectors are searched as one point, so many copies cost no more than one.
Points belong to the cell with the nearest of many centres, which are fitted to
a bounded sample.  Each point is compared with the members of the cells nearest
to it, in blocks of bounded size, however full a cell is.  How many cells
suffice is measured: for some points the true neighbours are found by
comparing them with all others, and so many cells are searched as hold nearly
all of those.  Distances are exact; only a neighbour in a cell further away
can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.kmeans import prepare_points, sq_dist
from feedlens.session import ship_code
from feedlens.sources.sinks import write_table

CELL_SIZE = 500
MOST_CELLS = 16_384
SAMPLED_PER_CELL = 8
CENTRE_STEPS = 3
# Points whose true neighbours are found, and the share of these that the searched cells must hold.
TESTED = 200
HELD = 0.98
BLOCK = 2048
_ROWS = 4096


def _vectors(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def cell_centres(points: DataFrame, n_points: int, cell_size: int = CELL_SIZE, seed: int = 42) -> np.ndarray:
    """Centres of about one cell for every ``cell_size`` points, from a sample of ``SAMPLED_PER_CELL`` points for each."""
    cells = max(1, min(MOST_CELLS, n_points // cell_size))
    sample = points.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(SAMPLED_PER_CELL * cells).toPandas()
    x = _vectors(sample["vec"])
    centres = x[:cells].copy()
    for _ in range(CENTRE_STEPS):
        own = np.concatenate([sq_dist(x[i:i + _ROWS], centres).argmin(axis=1) for i in range(0, len(x), _ROWS)])
        sums, n = np.zeros_like(centres), np.bincount(own, minlength=cells)
        np.add.at(sums, own, x)
        centres[n > 0] = sums[n > 0] / n[n > 0][:, None]
    return centres


def _closest(queries: pd.DataFrame, members: pd.DataFrame, n: int) -> pd.DataFrame:
    """(id, other, distance) of the ``n`` members nearest to each query, itself left out."""
    q, m = _vectors(queries["vec"]), _vectors(members["vec"])
    ids, others = queries["id"].to_numpy(), members["id"].to_numpy()
    far = sq_dist(q, m)
    far[ids[:, None] == others[None, :]] = np.inf
    best = np.argpartition(far, n - 1, axis=1)[:, :n] if n < len(m) else np.tile(np.arange(len(m)), (len(q), 1))
    row, col = np.repeat(np.arange(len(q)), best.shape[1]), best.ravel()
    row, col = row[np.isfinite(far[row, col])], col[np.isfinite(far[row, col])]
    return pd.DataFrame({"id": ids[row], "other": others[col], "distance": np.sqrt(((q[row] - m[col]) ** 2).sum(axis=1))})


def _first(df: DataFrame, key: str, n: int, *order: str) -> DataFrame:
    return (df.withColumn("_place", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
            .where(F.col("_place") <= n).drop("_place"))


def cells_to_search(points: DataFrame, centres: np.ndarray, n: int, seed: int = 42) -> int:
    """The number of nearest cells that hold ``HELD`` of the true neighbours of ``TESTED`` points."""
    tested = points.orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id").limit(TESTED).toPandas()
    bc = points.sparkSession.sparkContext.broadcast(tested)

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield _closest(bc.value, pdf, n)

    pairs = _first(points.mapInPandas(near, "id long, other long, distance double"), "id", n, "distance", "other")
    found = pairs.join(points.select(F.col("id").alias("other"), "vec"), on="other").select("id", "vec").toPandas()
    bc.unpersist()
    if not len(found):
        return 1
    query = _vectors(tested.set_index("id").loc[found["id"], "vec"])
    home, away = sq_dist(_vectors(found["vec"]), centres).argmin(axis=1), sq_dist(query, centres)
    place = (away < away[np.arange(len(home)), home][:, None]).sum(axis=1)
    return int(np.quantile(place, HELD, method="higher")) + 1


def nearest_points(points: DataFrame, n: int, out_dir: str, cell_size: int = CELL_SIZE, seed: int = 42) -> DataFrame:
    """(id, other, distance): about the ``n`` nearest others of every point (id, vec); ids and vectors are all different."""
    spark = points.sparkSession
    total = points.count()
    centres = cell_centres(points, total, cell_size, seed)
    searched = cells_to_search(points, centres, n, seed)
    shared = spark.sparkContext.broadcast(centres)

    def homes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), _ROWS):
                part = pdf.iloc[at:at + _ROWS]
                yield part.assign(cell=sq_dist(_vectors(part["vec"]), shared.value).argmin(axis=1).astype(np.int32))

    members = write_table(points.select("id", "vec").mapInPandas(homes, "id long, vec array<double>, cell int"), f"{out_dir}/cells")
    # One number for each cell.
    held = np.zeros(len(centres), np.int64)
    for cell, size in members.groupBy("cell").count().collect():
        held[cell] = size
    sizes = spark.sparkContext.broadcast(held)

    def wanted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A point goes to every block of its nearest cells, and on to further ones until they hold n others.
        blocks = -(-sizes.value // BLOCK)
        for pdf in batches:
            for at in range(0, len(pdf), _ROWS):
                part = pdf.iloc[at:at + _ROWS]
                order = sq_dist(_vectors(part["vec"]), shared.value).argsort(axis=1, kind="stable")
                before = np.cumsum(sizes.value[order], axis=1) - sizes.value[order]
                row, place = np.nonzero((np.arange(len(blocks)) < searched) | (before < n + 1))
                cell = order[row, place]
                times = blocks[cell]
                block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                row, cell = np.repeat(row, times), np.repeat(cell, times)
                for low in range(0, len(row), _ROWS):
                    some = slice(low, low + _ROWS)
                    yield pd.DataFrame({"id": part["id"].to_numpy()[row[some]], "vec": part["vec"].to_numpy()[row[some]],
                                        "cell": cell[some], "block": block[some]})

    queries = write_table(members.select("id", "vec").mapInPandas(wanted, "id long, vec array<double>, cell int, block int"),
                          f"{out_dir}/queries")
    # Blocks that many points want are dealt out to several tasks, with their members copied to each.
    turns = queries.groupBy("cell", "block").agg(F.ceil(F.count("*") / (4 * BLOCK)).cast("int").alias("turns"))
    blocks = spark.createDataFrame([(c, int(-(-size // BLOCK))) for c, size in enumerate(held.tolist())], "cell int, blocks int")
    dealt = (members.join(F.broadcast(blocks), on="cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .join(turns, on=["cell", "block"])
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))))
    asked = queries.join(turns, on=["cell", "block"]).withColumn("turn", F.pmod(F.xxhash64("id"), F.col("turns")).cast("int"))

    def compared(q: pd.DataFrame, m: pd.DataFrame) -> pd.DataFrame:
        if q.empty or m.empty:
            return pd.DataFrame({"id": [], "other": [], "distance": []})
        return pd.concat([_closest(q.iloc[i:i + _ROWS], m, n) for i in range(0, len(q), _ROWS)])

    key = ("cell", "block", "turn")
    pairs = (asked.select(*key, "id", "vec").groupBy(*key).cogroup(dealt.select(*key, "id", "vec").groupBy(*key))
             .applyInPandas(compared, "id long, other long, distance double"))
    return _first(pairs, "id", n, "distance", "other")


def nearest_neighbours(vectors: DataFrame, n: int, out_dir: str, id_col: str = "user_id", vec_col: str = "embedding",
                       cell_size: int = CELL_SIZE, seed: int = 42) -> DataFrame:
    """The ``n`` nearest others of every row: (id_col, neighbour_id, rank, distance), Euclidean, nearest first.

    Every row gets min(n, rows - 1) neighbours, never itself.  ``vectors``
    should be a stored table with different ids; rows without an id or a vector are left out.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    rows = prepare_points(vectors, id_col, vec_col)
    points = write_table(rows.groupBy("vec").agg(F.min("id").alias("id")), f"{out_dir}/points")
    if points.isEmpty():
        return spark.createDataFrame([], f"{id_col} long, neighbour_id long, rank int, distance double")
    near = nearest_points(points, n, out_dir, cell_size, seed).unionByName(
        points.select("id", F.col("id").alias("other"), F.lit(0.0).alias("distance")))
    copies = write_table(rows.join(points.withColumnRenamed("id", "point"), on="vec").select("id", "point"), f"{out_dir}/copies")
    # n + 1 rows of each point suffice, as one of them may be the row that asks.
    some = _first(copies, "point", n + 1, "id").select(F.col("id").alias("neighbour_id"), F.col("point").alias("other"))
    lists = (_first(near.join(some, on="other"), "id", n + 1, "distance", "neighbour_id").groupBy(F.col("id").alias("point"))
             .agg(F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["neighbour_id"] != F.col("id")), 1, n)
    return (copies.join(lists, on="point").select("id", F.posexplode(others).alias("place", "near"))
            .select(F.col("id").alias(id_col), "near.neighbour_id", (F.col("place") + 1).alias("rank"), "near.distance"))
