"""Cleans a corpus for training in five stages, each stored before the next one reads it.

Each stage is a function of (spark, docs, folder) that returns a DataFrame.
All but the last return the columns of ``docs``.  ``folder`` holds the side
tables: ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import decontamination, pieces, quality, secrets, simhash
from feedlens.llm.frames import stored, unused_name, with_workers
from feedlens.llm.jobs import PREDICTED_FROM, vocabulary_path
from feedlens.session import new_run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier, fitted to all labelled ones, scores below its threshold.

    Null and empty texts are scored like others.  Without at least two labelled
    documents of either class there is nothing to judge by, and nothing is dropped.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(stored(quality.with_statistics(docs)).join(labels, "doc_id"))
    if not model.fitted:
        return docs
    score = unused_name(docs, "quality_score")
    return (with_workers(docs).withColumn(score, model.column(quality.statistics("text")))
            .filter(F.col(score) >= PREDICTED_FROM).drop(score))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the least doc_id."""
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item, also with a few edits."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps every document and masks the secrets in its text."""
    return secrets.mask_secrets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document, with the source bytes of each piece."""
    return pieces.encode_documents(docs, vocabulary_path()).select("doc_id", "ids", "starts", "ends")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; each result is written as Parquet and read again."""
    out = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
