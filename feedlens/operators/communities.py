"""Lasting ids for clusters across clustering runs that each number their clusters afresh."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.ranking import broadcast_if_small
from feedlens.operators.threads import thread_roots
from feedlens.session import ship_code
from feedlens.sources.sinks import write_table


def best_matching(common: np.ndarray) -> list[tuple[int, int]]:
    """Row and column pairs, each used once, with the largest sum of ``common``; pairs of 0 are left out.

    Rows are placed one by one.  Each takes the cheapest chain of moves that
    ends at a free column, with prices that keep all earlier choices optimal.
    """
    if common.shape[0] > common.shape[1]:
        return [(i, j) for j, i in best_matching(common.T)]
    rows, columns = common.shape
    cost = common.max(initial=0) - common.astype(np.int64)
    row_price, column_price = np.zeros(rows, np.int64), np.zeros(columns, np.int64)
    holder = np.full(columns, -1)
    for start in range(rows):
        far = np.iinfo(np.int64).max
        distance, came_from, closed = np.full(columns, far), np.full(columns, -1), np.zeros(columns, bool)
        row, column, so_far = start, -1, 0
        while True:
            reach = so_far + cost[row] - row_price[row] - column_price
            shorter = ~closed & (reach < distance)
            distance[shorter], came_from[shorter] = reach[shorter], column
            column = int(np.where(closed, far, distance).argmin())
            so_far = distance[column]
            closed[column] = True
            if holder[column] < 0:
                break
            row = holder[column]
        row_price[start] += so_far
        inner = closed & (holder >= 0)
        row_price[holder[inner]] += so_far - distance[inner]
        column_price[closed] -= so_far - distance[closed]
        while column >= 0:
            before = came_from[column]
            holder[column] = holder[before] if before >= 0 else start
            column = before
    return [(int(i), j) for j, i in enumerate(holder) if i >= 0 and common[i, j] > 0]


def _matched(common: pd.DataFrame) -> pd.DataFrame:
    """The best pairs of one run's clusters with those of the run before."""
    table = common.pivot(index="cluster", columns="previous_cluster", values="kept").fillna(0)
    pairs = best_matching(table.to_numpy(np.int64))
    return pd.DataFrame({"run": common["run"].iloc[0], "cluster": [table.index[i] for i, _ in pairs],
                         "previous_cluster": [table.columns[j] for _, j in pairs],
                         "kept": [int(table.iat[i, j]) for i, j in pairs]})


def community_history(runs: DataFrame, folder: str, run: str = "run_date") -> DataFrame:
    """One row per run and cluster of ``runs`` (run, user_id, cluster), with its lasting community.

    A run's clusters are matched one-to-one with those of the run before so
    that as many authors as possible stay together, and take over their
    partner's community.  Others get new numbers from 0 on, by run and then by
    smallest user_id.  Repeated rows count once.  ``folder`` takes the tables
    in between; what one task gets at once is one number per two clusters of
    neighbouring runs, never their members.
    """
    ship_code(runs.sparkSession)
    members = runs.select(F.col(run).alias("run"), "user_id", "cluster").distinct()
    # One row per run, so a single window partition is fine.
    dates = members.select("run").distinct().withColumn("previous_run", F.lag("run").over(Window.orderBy("run")))
    earlier = members.select(F.col("run").alias("previous_run"), "user_id", F.col("cluster").alias("previous_cluster"))
    common = (members.join(broadcast_if_small(dates), on="run").join(earlier, on=["previous_run", "user_id"])
              .groupBy("run", "previous_run", "cluster", "previous_cluster").agg(F.count(F.lit(1)).alias("kept")))
    kind, number = members.schema["run"].dataType.simpleString(), members.schema["cluster"].dataType.simpleString()
    pairs = common.drop("previous_run").groupBy("run").applyInPandas(
        _matched, f"run {kind}, cluster {number}, previous_cluster {number}, kept long")
    clusters = write_table(
        members.groupBy("run", "cluster").agg(F.count(F.lit(1)).alias("members"), F.min("user_id").alias("first_user"))
        .join(pairs, on=["run", "cluster"], how="left").join(broadcast_if_small(dates), on="run")
        .withColumn("key", F.concat_ws(" ", "run", "cluster"))
        .withColumn("parent_key", F.when(F.col("previous_cluster").isNotNull(), F.concat_ws(" ", "previous_run", "previous_cluster"))),
        f"{folder}/clusters")
    roots = thread_roots(clusters.where("parent_key is not null").select(F.col("key").alias("post_key"), "parent_key"), folder)
    # One row per new community, so a single window partition is fine here too.
    named = clusters.where("parent_key is null").select(
        F.col("key").alias("root_key"), (F.row_number().over(Window.orderBy("run", "first_user")) - 1).cast("long").alias("community"))
    return (clusters.join(roots.select(F.col("post_key").alias("key"), "root_key"), on="key", how="left")
            .withColumn("root_key", F.coalesce("root_key", "key")).join(named, on="root_key")
            .select(F.col("run").alias(run), "cluster", "community", "members", "previous_cluster",
                    F.coalesce("kept", F.lit(0)).cast("long").alias("kept")))
