"""Ranking and join helpers that stay distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number all rows from 1 in ``order`` without moving them into one task.

    A window with no partition sends every row to a single task.  Instead the
    rows are range-partitioned by the order (a row id breaks runs of equal
    keys so one repeated value cannot fill a partition), numbered within each
    range, and shifted by the sizes of the ranges before them; the size table
    has one row per partition.
    """
    ordered = (df.withColumn("_tie", F.monotonically_increasing_id())
               .repartitionByRange(*order, F.col("_tie"))
               .withColumn("_part", F.spark_partition_id()))
    ordered = ordered.persist()
    w = Window.partitionBy("_part").orderBy(*order, F.col("_tie"))
    numbered = ordered.withColumn("_rn", F.row_number().over(w))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = numbered.join(F.broadcast(offsets), on="_part")
    return out.withColumn(name, (F.col("_off") + F.col("_rn")).cast("long")).drop("_part", "_tie", "_rn", "_off")


def broadcast_if_small(df: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """``df`` as a broadcast table when it has at most ``most_rows`` rows, else unchanged.

    For tables of one row per model or run: joining large tables to them by a shuffle would put
    all rows of one model or run in one task.
    """
    rows = df.limit(most_rows + 1).collect()
    if len(rows) > most_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
