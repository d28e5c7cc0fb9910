"""Removal of repeated posts.

Keeping the earliest row per key is written as an aggregate of a struct
ordered by (time missing, time, remaining columns), not as a window: the
aggregate combines map-side, so a key repeated across a third of the table
shrinks to one row per task before the shuffle.  Rows without a key are all
kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.keys import normalize_key
from feedlens.functions.text import clean_text
from feedlens.sources.tables import POSTS_COLUMNS


def keep_earliest(df: DataFrame, keys: list[str], time_col: str = "Timestamp") -> DataFrame:
    """One row per distinct ``keys`` (all non-null): the row with the smallest time, null time last."""
    # The time leads the comparison; the other columns only settle ties.
    others = [time_col, *(c for c in df.columns if c not in keys and c != time_col)]
    order = F.struct(F.col(time_col).isNull().alias("_late"), *[F.col(c) for c in others])
    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    keyed = df.where(has_keys).groupBy(*keys).agg(F.min(order).alias("_row"))
    kept = keyed.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)
    return kept.unionByName(df.where(~has_keys))


def dedupe_posts_by_key(posts: DataFrame) -> DataFrame:
    """The earliest row per normalised post id; rows with a null id are kept."""
    with_key = posts.select(*POSTS_COLUMNS, normalize_key("Hash").alias("post_key"))
    return keep_earliest(with_key, ["post_key"])


def dedupe_posts_by_text(posts: DataFrame) -> DataFrame:
    """The earliest post per author and cleaned text; null authors and empty texts are kept."""
    cleaned = clean_text("Text")
    with_text = posts.select(*POSTS_COLUMNS, F.when(cleaned != "", cleaned).alias("_ct"))
    kept = keep_earliest(with_text, ["Fid", "_ct"])
    return kept.select(*POSTS_COLUMNS, F.coalesce(F.col("_ct"), clean_text("Text")).alias("cleaned_text"))


def dedupe_posts(posts: DataFrame, by: str = "key") -> DataFrame:
    """Remove repeated posts by normalised id (``by='key'``) or by author and cleaned text (``by='text'``)."""
    if by == "key":
        return dedupe_posts_by_key(posts)
    if by == "text":
        return dedupe_posts_by_text(posts)
    raise ValueError(f"by must be 'key' or 'text', not {by!r}")
