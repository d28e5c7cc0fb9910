"""Corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (decontamination, language, licenses, packing, phrases, pieces, quality, ranking, rules, secrets, sharding,
                          simhash, toxicity)
from feedlens.llm.frames import crc_bucket, stored

PREDICTED_FROM = 0.3
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """The public SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled four fifths by doc_id."""
    vectors = stored(quality.with_statistics(_table(spark, folder, "documents"))
                     .withColumn("held_out", crc_bucket("doc_id", 5) == 0))
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(vectors.filter("not held_out").join(labels, "doc_id"))
    return (vectors.select("doc_id", "held_out", model.column(F.col("vector")).alias("score"))
            .withColumn("predicted", (F.col("score") >= PREDICTED_FROM).cast("int")))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters by doc_id."""
    docs = _table(spark, folder, "documents")
    held_out = crc_bucket("doc_id", 4) == 2
    model = language.fit_languages(docs.filter(~held_out), vocabulary_path())
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled ones in three quarters by doc_id."""
    docs = _table(spark, folder, "documents")
    held_out = crc_bucket("doc_id", 4) == 2
    labels = _table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.fit_toxicity(docs, labels).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the edits between them."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by known kind, a digest of their spans, and all spans as text."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("known", "random"))).alias("spans"))


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with shards as near in bytes as groups of equal texts allow."""
    return sharding.shard_documents(_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether fixed and risk-controlled rules keep it, by language."""
    docs = _table(spark, folder, "documents").withColumn("stratum", F.coalesce("lang", F.lit("unknown")))
    measured = stored(rules.measure_documents(docs, "stratum"))
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    cutoffs = rules.fit_rules(measured.join(labels, "doc_id"))
    return (measured.withColumn("base_failed", rules.base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~rules.rejected(cutoffs, F.col("stratum")))
            .select("doc_id", *rules.MEASURES[:5], "base_failed", "kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the least doc_id among its near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice found in a document."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's piece ids, digest of the decoded text, and source bytes that pieces cover."""
    found = pieces.encode_documents(_table(spark, folder, "documents"), vocabulary_path())
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
                        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("covered_bytes"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language, with the counts behind their scores."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2,048, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranking.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
