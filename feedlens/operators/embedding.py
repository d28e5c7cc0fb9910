"""Post and author vectors.

Stored post vectors are validated and reduced to one vector per post key.
New vectors come from an encoder: any picklable object mapping a list of
texts to a matrix.  Encoders run in an iterator pandas UDF that loads the
model once per task and feeds it Arrow batches; an encoder may instead offer
a ``column`` method returning a built-in expression, which then runs in the
JVM.

Author vectors are element-wise means, accumulated in double precision by one
``avg`` per vector position, so the aggregate combines map-side and a
prolific author's rows never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.keys import normalize_key
from feedlens.functions.text import TOKEN_PATTERN, text_or_placeholder
from feedlens.operators.ranking import broadcast_if_small
from feedlens.session import ship_code

DEFAULT_MODEL = "enc-small-v1"


# ---- stored vectors ------------------------------------------------------------

def validate_cast_vectors(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored post vectors into clean rows and quarantined rows with a reason.

    A row is valid when its vector is present, holds no null, NaN or infinite
    element, and has the most frequent length among its model's vectors (the
    larger length wins a tie).  Clean rows are keyed by normalised post id and
    exact repeats appear once.
    """
    emb = F.col("embedding")
    sized = raw.withColumn("_len", F.size(emb))
    per_len = broadcast_if_small(modal_lengths(raw).withColumnRenamed("modal_len", "_modal_len"))
    bad_element = F.exists(emb, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    checked = (sized.join(per_len, on="model", how="left")
               .withColumn("reason",
                           F.when(emb.isNull(), F.lit("null_embedding"))
                           .when(bad_element, F.lit("bad_element"))
                           .when(F.col("_len") != F.col("_modal_len"), F.lit("wrong_length"))))
    raw_cols = raw.columns
    quarantine = checked.where(F.col("reason").isNotNull()).select(*raw_cols, "reason")
    clean = (checked.where(F.col("reason").isNull())
             .select(normalize_key("Hash").alias("post_key"), "model", "embedding", "created_at")
             .distinct())
    return clean, quarantine


def modal_lengths(raw: DataFrame) -> DataFrame:
    """Per model, the most frequent length of its non-null vectors (the larger on a tie): (model, modal_len).

    One row per model, from a single aggregate over the vector table.
    """
    emb = F.col("embedding")
    return (raw.where(emb.isNotNull()).groupBy("model", F.size(emb).alias("_len"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("model").agg(F.max(F.struct("_n", "_len"))["_len"].alias("modal_len")))


def latest_vectors(clean: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """One vector per post key for ``model``: the one stored last."""
    latest = (clean.where(F.col("model") == model)
              .groupBy("post_key")
              .agg(F.max(F.struct("created_at", "embedding")).alias("_v")))
    return latest.select("post_key", F.col("_v.embedding").alias("embedding"))


def attach_vectors(posts: DataFrame, vectors: DataFrame) -> DataFrame:
    """Post rows joined to their key's vector; rows without one are dropped."""
    return posts.join(vectors, on="post_key", how="inner")


# ---- means ------------------------------------------------------------------------

def vector_width(df: DataFrame, vec_col: str = "embedding") -> int | None:
    """The single width of a vector column; raises when widths differ."""
    r = df.agg(F.min(F.size(vec_col)).alias("lo"), F.max(F.size(vec_col)).alias("hi")).first()
    if r["lo"] is None:
        return None
    if r["lo"] != r["hi"]:
        raise ValueError(f"vectors in {vec_col!r} have widths {r['lo']} to {r['hi']}")
    return int(r["lo"])


def mean_vectors(df: DataFrame, key: str | list[str], vec_col: str = "embedding", width: int | None = None,
                 count_col: str = "embedded_posts") -> DataFrame:
    """Element-wise mean vector (array<double>) and row count per ``key``.

    One ``avg`` per position keeps the aggregate a plain, partially combined
    hash aggregate.  ``width`` is looked up when not given.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if width is None:
        width = vector_width(df, vec_col)
    if width is None:
        schema = df.select(*keys).schema.add(vec_col, T.ArrayType(T.DoubleType())).add(count_col, T.LongType())
        return df.sparkSession.createDataFrame([], schema)
    v = F.col(vec_col)
    aggs = [F.avg(v[i].cast("double")).alias(f"_m{i}") for i in range(width)]
    m = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col), *aggs)
    return m.select(*keys, F.array(*[F.col(f"_m{i}") for i in range(width)]).alias(vec_col), count_col)


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two numeric arrays, in double precision; arrays of unequal length are an error."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(F.size(a) != F.size(b), F.raise_error(F.lit("vectors of unequal length")).cast("double")).otherwise(total)


def embedding_coverage(user_vectors: DataFrame) -> DataFrame:
    """One row: authors with a vector, post rows averaged, and the vector width."""
    return user_vectors.agg(
        F.count(F.lit(1)).alias("authors"),
        F.sum("embedded_posts").cast("long").alias("posts"),
        F.max(F.size("embedding")).cast("int").alias("width"))


# ---- encoders --------------------------------------------------------------------

class HashingEncoder:
    """A deterministic feature-hashing text encoder.

    Each word (a run of Unicode letters, numbers and underscores) adds one to
    the position ``crc32(utf8(word)) mod dim``; vectors are then scaled to
    unit length.  It is lexical, not semantic: equal texts get equal vectors
    and shared words pull vectors together.  ``dim`` must be a power of two.
    """

    def __init__(self, dim: int = 64):
        if dim <= 0 or dim & (dim - 1):
            raise ValueError("dim must be a power of two")
        self.dim = dim

    @property
    def identity(self) -> str:
        return f"dim={self.dim}"

    def __call__(self, texts: list[str]) -> np.ndarray:
        import re
        import zlib

        import regex

        word, ascii_word = regex.compile(TOKEN_PATTERN), re.compile(rb"[0-9A-Za-z_]+")
        # Most texts are ASCII, where the same words are found faster in the bytes.
        words = [ascii_word.findall(t.encode()) if t.isascii() else [w.encode("utf-8") for w in word.findall(t)]
                 for t in (t or "" for t in texts)]
        counts = [len(ws) for ws in words]
        buckets = np.fromiter((zlib.crc32(w) for ws in words for w in ws), np.int64, sum(counts)) & (self.dim - 1)
        cells = np.repeat(np.arange(len(texts)), counts) * self.dim + buckets
        return np.bincount(cells, minlength=len(texts) * self.dim).reshape(len(texts), self.dim).astype(np.float64)


class OnnxSentenceEncoder:
    """Adapter for a sentence-embedding model exported to ONNX, with a ``tokenizers`` JSON file.

    The model must take ``input_ids`` and ``attention_mask`` and return token
    states; vectors are the mean of all token states.  Texts of more than
    ``max_length`` tokens go through the model in several windows.  Both files are read on the
    executors, once per task, so they must sit on a path every executor sees.
    """

    def __init__(self, model_path: str, tokenizer_path: str, max_length: int = 256):
        self.model_path, self.tokenizer_path, self.max_length = model_path, tokenizer_path, max_length
        self._session = None

    @property
    def identity(self) -> str:
        return f"{self.model_path}, {self.tokenizer_path}, {self.max_length}"

    def _load(self):
        import onnxruntime
        from tokenizers import Tokenizer

        tok = Tokenizer.from_file(self.tokenizer_path)
        tok.enable_truncation(self.max_length)
        self._session = (onnxruntime.InferenceSession(self.model_path), tok)

    def __getstate__(self):
        return {"model_path": self.model_path, "tokenizer_path": self.tokenizer_path,
                "max_length": self.max_length, "_session": None}

    def __call__(self, texts: list[str]) -> np.ndarray:
        if self._session is None:
            self._load()
        sess, tok = self._session
        windows = [(row, w.ids) for row, e in enumerate(tok.encode_batch(list(texts))) for w in (e, *e.overflowing)]
        ids = np.zeros((len(windows), max(1, *(len(w) for _, w in windows))), dtype=np.int64)
        mask = np.zeros_like(ids)
        for i, (_, w) in enumerate(windows):
            ids[i, :len(w)], mask[i, :len(w)] = w, 1
        feeds = {"input_ids": ids, "attention_mask": mask}
        names = {i.name for i in sess.get_inputs()}
        if "token_type_ids" in names:
            feeds["token_type_ids"] = np.zeros_like(ids)
        states = sess.run(None, {k: v for k, v in feeds.items() if k in names})[0]
        m = mask[..., None].astype(np.float64)
        sums, counts = np.zeros((len(texts), states.shape[-1])), np.zeros((len(texts), 1))
        rows = [row for row, _ in windows]
        np.add.at(sums, rows, (states * m).sum(axis=1))
        np.add.at(counts, rows, m.sum(axis=1))
        return sums / np.maximum(counts, 1.0)


def _unit_rows(mat: np.ndarray) -> np.ndarray:
    mat = np.asarray(mat, dtype=np.float64)
    if mat.shape[1]:
        # A text without words has no direction of its own and gets the first axis.
        mat = mat.copy()
        mat[~mat.any(axis=1), 0] = 1.0
    return (mat / np.linalg.norm(mat, axis=1, keepdims=True)).astype(np.float32)


def encode_column(text: Column, encoder, batch_size: int = 32) -> Column:
    """Unit-length vectors of ``text`` from ``encoder``.

    Encoders with a ``column`` method run as built-in expressions; others run
    in an iterator pandas UDF, ``batch_size`` texts per model call.
    """
    if hasattr(encoder, "column"):
        return encoder.column(text)
    ship_code(SparkSession.getActiveSession())

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            texts = s.tolist()
            parts = [_unit_rows(encoder(texts[i:i + batch_size])) for i in range(0, len(texts), batch_size)]
            mat = np.vstack(parts) if parts else np.zeros((0, 0), dtype=np.float32)
            yield pd.Series(list(mat))

    return _encode(text)


def embed_text(df: DataFrame, encoder, text_col: str = "cleaned_text", out_col: str = "embedding",
               batch_size: int = 32, rebalance: bool = True) -> DataFrame:
    """Add a unit-length vector of each row's text (placeholder when blank).

    For model encoders the rows are first spread round-robin over the
    partitions, so a prolific author's posts do not all wait on one task.
    """
    if not hasattr(encoder, "column") and rebalance:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.withColumn(out_col, encode_column(text_or_placeholder(text_col), encoder, batch_size))
