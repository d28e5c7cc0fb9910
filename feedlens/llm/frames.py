"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import checkpoint_dir, ship_code


def text_of(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    The copy survives the loss of executors and cuts the lineage, so nothing
    above it runs twice.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def with_workers(df: DataFrame) -> DataFrame:
    """``df``, after making this package importable by the Python workers."""
    ship_code(df.sparkSession)
    return df


def crc_bucket(column: str, buckets: int) -> Column:
    """crc32 of the column's text form modulo ``buckets``; rows with a null go to bucket 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % buckets, F.lit(0))


def bounded_sample(df: DataFrame, stratum: str, key: str, per_stratum: int) -> DataFrame:
    """About ``per_stratum`` rows of each stratum at most, chosen by a hash of ``key``.

    Strata are counted first, then rows whose hash falls under the stratum's
    share stay: no sorting, no window, and the same rows on every run.
    """
    counts = {r[stratum]: r["count"] for r in df.groupBy(stratum).count().collect() if r[stratum] is not None}
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000))
    keep = F.lit(False)
    for value, n in sorted(counts.items()):
        keep = keep | ((F.col(stratum) == F.lit(value)) & (place < int(1_000_000 * min(1.0, per_stratum / n))))
    return df.filter(keep)
