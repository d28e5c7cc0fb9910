"""Writers for stage tables and exports.

Every writer targets a folder the caller names and never deletes: callers
pass a fresh folder per run (see ``feedlens.session.new_run_dir``), so a
failed or repeated run cannot clobber an earlier result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Export ``df`` as CSV with a header row; arrays and structs are written as JSON text."""
    flat = df.select(*[F.to_json(F.col(f.name)).alias(f.name)
                       if f.dataType.typeName() in ("array", "struct", "map") else F.col(f.name)
                       for f in df.schema.fields])
    flat.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Export ``df`` as JSON, one line per row."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def write_vectors(df: DataFrame, path: str, id_col: str = "user_id") -> DataFrame:
    """Store a vector table (an id column, an array column, extra columns) and read it back."""
    if id_col not in df.columns:
        raise ValueError(f"vector table needs an id column {id_col!r}")
    return write_table(df, path)


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read a vector table stored by ``write_vectors``."""
    return spark.read.parquet(path)
