"""Text vectors that are kept, so that each text goes to an encoder once."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.embedding import embed_text

STORED = "digest string, encoded_in date, embedding array<float>"


class VectorStore:
    """Vectors by text digest, in a folder of ``root`` for each encoder.

    ``identity`` names the encoder and its options; another one never sees
    these vectors.  Only texts without a stored vector are encoded, each once
    however often it is given, and what a stopped run had stored is not encoded again.
    """

    def __init__(self, root: str, encoder, identity: str):
        self.encoder = encoder
        self.path = f"{root.rstrip('/')}/{hashlib.sha256(identity.encode()).hexdigest()[:32]}"

    def read(self, spark) -> DataFrame:
        """All stored vectors: (digest, encoded_in, embedding)."""
        spark.createDataFrame([], STORED).write.mode("append").parquet(self.path)
        return spark.read.schema(STORED).parquet(self.path)

    def add(self, texts: DataFrame, text_col: str, day) -> None:
        """Encode the texts that have no vector yet, noting the date ``day``."""
        new = (texts.select(F.sha2(text_col, 256).alias("digest"), text_col).dropDuplicates(["digest"])
               .join(self.read(texts.sparkSession).select("digest"), on="digest", how="left_anti"))
        (embed_text(new, self.encoder, text_col).select("digest", F.lit(day).cast("date").alias("encoded_in"), "embedding")
         .write.mode("append").parquet(self.path))

    def attach(self, df: DataFrame, text_col: str) -> DataFrame:
        """``df`` with ``encoded_in`` and ``embedding`` of each row's text; rows whose text was never added are dropped."""
        return df.withColumn("digest", F.sha2(text_col, 256)).join(self.read(df.sparkSession), on="digest").drop("digest")
