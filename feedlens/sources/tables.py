"""Readers for the raw feed tables.

Each reader checks that the required columns exist (reading only the Parquet
footers, so a bad input fails before any row is read), then selects just
those columns so Catalyst prunes the scan to them.  Names stay as in the raw
files; the operators rename them where they derive new columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTS_COLUMNS = ("Fid", "Hash", "Text", "Timestamp", "ParentCastId")
REACTIONS_COLUMNS = ("TargetCastId", "ReactionType", "Timestamp")
REACTIONS_OPTIONAL = ("Fid",)
CAST_VECTORS_COLUMNS = ("Hash", "model", "embedding", "created_at")
TOPIC_REPLIES_COLUMNS = ("run_id", "cluster", "attempt", "requested_at", "response")


class MissingColumnsError(ValueError):
    """An input lacks columns a job needs."""


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required: tuple[str, ...], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns {missing}; has {df.columns}")


def read_checked(spark: SparkSession, path: str, required: tuple[str, ...],
                 optional: tuple[str, ...] = (), what: str = "table") -> DataFrame:
    """Read Parquet at ``path`` keeping ``required`` (checked) and any present ``optional`` columns."""
    df = spark.read.parquet(path)
    require_columns(df, required, f"{what} at {path}")
    keep = list(required) + [c for c in optional if c in df.columns]
    return df.select(*keep)


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Raw posts: Fid, Hash, Text, Timestamp, ParentCastId."""
    return read_checked(spark, path, POSTS_COLUMNS, what="posts")


def read_reactions(spark: SparkSession, path: str) -> DataFrame:
    """Raw reactions: TargetCastId, ReactionType, Timestamp and Fid when present."""
    return read_checked(spark, path, REACTIONS_COLUMNS, REACTIONS_OPTIONAL, what="reactions")


def read_cast_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Stored post vectors: Hash, model, embedding, created_at."""
    return read_checked(spark, path, CAST_VECTORS_COLUMNS, what="post vectors")


def read_topic_replies(spark: SparkSession, path: str) -> DataFrame:
    """Stored replies of a topic-labelling model, one row per attempt."""
    return read_checked(spark, path, TOPIC_REPLIES_COLUMNS, what="topic replies")


class FeedTables:
    """The feed's tables inside one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def posts(self) -> DataFrame:
        return read_posts(self.spark, self.path("casts"))

    def reactions(self) -> DataFrame:
        return read_reactions(self.spark, self.path("reactions"))

    def cast_vectors(self) -> DataFrame:
        return read_cast_vectors(self.spark, self.path("cast_vectors"))

    def topic_replies(self) -> DataFrame:
        return read_topic_replies(self.spark, self.path("topic_replies"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
