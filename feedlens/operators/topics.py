"""Topic labels for clusters from a pluggable language model.

A prompt is built per cluster from its representatives' raw text.  Model
calls are side effects, so every reply is stored before anything reads it:
Spark may run a task twice or re-run a lazy plan, and a stored attempts
table makes later stages read the same replies.  Replies are untrusted
text: only the span from the first ``{`` to the last ``}`` is parsed, as
strict JSON, and only the expected fields are kept.

A *client* is a picklable object with ``complete(prompt: str) -> str``; it
is created on the executors through a factory, so credentials live in the
factory, never in a stored manifest.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.session import ship_code

TOPIC_TYPE = T.ArrayType(T.StructType([T.StructField("label", T.StringType()),
                                       T.StructField("explanation", T.StringType())]))

PARSED_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("cluster_theme", T.StringType()),
    T.StructField("topics", TOPIC_TYPE),
    T.StructField("error", T.StringType()),
])

PROMPT_HEAD = (
    "You label groups of social-media authors by what they write about.\n"
    "Here are {n} representative posts from one group:\n\n"
)
PROMPT_TAIL = (
    "\n\nUsing only these posts, name the 3 to 5 main topics of the group. Give each topic a label of "
    "2 to 5 words and an explanation of 1 to 2 sentences, and give the whole group a theme of at most "
    "5 words. Reply with JSON only, shaped as "
    '{"cluster_theme": "...", "topics": [{"label": "...", "explanation": "..."}]}, and nothing else.'
)


# ---- prompts ---------------------------------------------------------------------------

def cluster_prompts(reps: DataFrame) -> DataFrame:
    """One prompt per cluster with representatives: 'Post i: <raw text>' blocks joined by blank lines."""
    g = reps.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("rank", "text"))).alias("p"))
    block = F.array_join(F.transform("p", lambda x, i: F.concat(F.lit("Post "), (i + 1).cast("string"),
                                                                  F.lit(": "), F.coalesce(x["text"], F.lit("")))),
                         "\n\n")
    head = F.replace(F.lit(PROMPT_HEAD), F.lit("{n}"), F.col("post_count").cast("string"))
    out = g.select(F.col("cluster").cast("int").alias("cluster"), F.size("p").cast("int").alias("post_count"),
                   block.alias("posts_block"))
    return out.withColumn("prompt", F.concat(head, F.col("posts_block"), F.lit(PROMPT_TAIL)))


# ---- parsing -----------------------------------------------------------------------------

def _whole(value) -> str | None:
    """A parsed string with halves of torn characters replaced, so that it can be stored; None for other values."""
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(value, str) else None


def parse_reply(response: str | None) -> dict:
    """Parse one reply: the span from its first '{' to its last '}' must be one strict JSON value.

    Returns ok, raw_json, cluster_theme (a string or None), topics (list of
    label/explanation pairs, or None) and error.  ``has_brace`` tells a
    reply without any JSON (retried at once) from a broken one.
    """
    if response is None:
        return {"ok": False, "has_brace": False, "raw_json": None, "cluster_theme": None, "topics": None,
                "error": "call raised"}
    start, end = response.find("{"), response.rfind("}")
    if start < 0:
        return {"ok": False, "has_brace": False, "raw_json": None, "cluster_theme": None, "topics": None,
                "error": "no JSON object in reply"}
    text = response[start:end + 1] if end >= start else ""

    def strict_constant(name):
        raise ValueError(f"{name} is not JSON")

    try:
        value = json.loads(text, parse_constant=strict_constant)
    except (ValueError, RecursionError) as e:
        return {"ok": False, "has_brace": True, "raw_json": None, "cluster_theme": None, "topics": None,
                "error": f"invalid JSON: {e}"}
    theme = value.get("cluster_theme") if isinstance(value, dict) else None
    topics = value.get("topics") if isinstance(value, dict) else None
    if isinstance(topics, list):
        parsed = []
        for t in topics:
            t = t if isinstance(t, dict) else {}
            lab, exp = t.get("label"), t.get("explanation")
            parsed.append({"label": _whole(lab),
                           "explanation": _whole(exp)})
        topics = parsed
    else:
        topics = None
    return {"ok": True, "has_brace": True, "raw_json": text,
            "cluster_theme": _whole(theme), "topics": topics, "error": None}


@F.pandas_udf(PARSED_TYPE)
def parse_reply_column(responses: pd.Series) -> pd.DataFrame:
    """``parse_reply`` over an Arrow batch of replies."""
    rows = [parse_reply(None if r is None or (isinstance(r, float) and pd.isna(r)) else r) for r in responses]
    return pd.DataFrame([{k: r[k] for k in ("ok", "raw_json", "cluster_theme", "topics", "error")} for r in rows])


def parse_topics(attempts: DataFrame, keys: tuple[str, ...] = ("run_id", "cluster")) -> DataFrame:
    """Per group of ``keys``: the first attempt (ascending) whose reply parses.

    attempts is the successful attempt number, or the attempts made when none
    parsed; then raw_json, cluster_theme and topics are null and error says why.
    """
    ship_code(attempts.sparkSession)
    p = attempts.withColumn("_p", parse_reply_column(F.col("response")))
    ok = F.col("_p.ok")
    first_ok = F.min(F.when(ok, F.struct(F.col("attempt").alias("attempt"), F.col("_p.raw_json").alias("raw_json"),
                                        F.col("_p.cluster_theme").alias("cluster_theme"),
                                        F.col("_p.topics").alias("topics"))))
    # An attempt log's own error (a raised call, no client) explains a failure better than the parse.
    why = F.coalesce(F.col("error"), F.col("_p.error")) if "error" in attempts.columns else F.col("_p.error")
    last = F.max(F.struct(F.col("attempt").alias("attempt"), why.alias("error")))
    g = p.groupBy(*keys).agg(first_ok.alias("s"), last.alias("f"))
    failed = F.col("s").isNull()
    return g.select(
        *keys,
        F.col("s.cluster_theme").alias("cluster_theme"),
        F.col("s.topics").alias("topics"),
        F.col("s.raw_json").alias("raw_json"),
        F.when(failed, F.col("f.attempt")).otherwise(F.col("s.attempt")).cast("int").alias("attempts"),
        F.when(failed, F.coalesce(F.col("f.error"), F.lit("no reply parsed"))).alias("error"))


def theme_summary(topics: DataFrame, keys: tuple[str, ...] = ("run_id", "cluster")) -> DataFrame:
    """One line per labelled cluster: theme ('Unknown' when the reply has no theme key) and labels joined by ', '."""
    ok = topics.where(F.col("error").isNull())
    has_key = F.array_contains(F.json_object_keys("raw_json"), "cluster_theme")
    theme = F.when(F.col("cluster_theme").isNotNull(), F.col("cluster_theme")).when(~has_key, F.lit("Unknown"))
    labels = F.array_join(F.transform(F.coalesce("topics", F.array().cast(TOPIC_TYPE)),
                                      lambda t: F.coalesce(t["label"], F.lit(""))), ", ")
    return ok.select(*keys, theme.alias("theme"), labels.alias("topics"))


def topic_distribution(assignments: DataFrame, topics: DataFrame) -> DataFrame:
    """Authors, and their share of all assigned authors, per run and distinct non-empty topic label.

    An author inherits every label of their cluster, so shares can sum above 1.
    """
    sizes = assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    total = assignments.select(F.count(F.lit(1))).scalar()
    labels = (topics.where(F.col("error").isNull())
              .select("run_id", "cluster", F.explode("topics").alias("t"))
              .select("run_id", "cluster", F.col("t.label").alias("label"))
              .where(F.col("label").isNotNull() & (F.col("label") != ""))
              .distinct())
    j = labels.join(sizes, on="cluster").groupBy("run_id", "label").agg(
        F.sum("members").cast("long").alias("authors"))
    return j.select("run_id", "label", "authors", (F.col("authors") / total).alias("share"))


# ---- model calls ------------------------------------------------------------------------

def run_with_retries(call: Callable[[], str], max_attempts: int = 3, backoff_s: float = 2.0,
                     sleep: Callable[[float], None] = time.sleep) -> list[dict]:
    """Call until a reply parses or ``max_attempts`` are used; return one record per attempt.

    A call that raises, or a reply with '{' that does not parse, is an error
    and is followed by a ``backoff_s`` wait (also after the last attempt); a
    reply with no '{' is retried at once.
    """
    out = []
    for attempt in range(1, max_attempts + 1):
        requested = _dt.datetime.now(_dt.timezone.utc)
        try:
            response, raised = call(), None
        except Exception as e:  # a failing call must not stop the other clusters
            response, raised = None, f"{type(e).__name__}: {e}"
        parsed = parse_reply(response)
        error = raised or (None if parsed["ok"] or not parsed["has_brace"] else parsed["error"])
        out.append({"attempt": attempt, "requested_at": requested, "response": response,
                    "ok": parsed["ok"], "error": error, "waited_s": backoff_s if error else 0.0})
        if parsed["ok"]:
            break
        if error:
            sleep(backoff_s)
    return out


class ReplayClient:
    """A client that replays stored replies in order; a None reply raises, as a failed call would."""

    def __init__(self, replies: list[str | None]):
        self.replies = list(replies)
        self.calls = 0

    def complete(self, prompt: str) -> str:
        i = self.calls
        self.calls += 1
        if i >= len(self.replies) or self.replies[i] is None:
            raise RuntimeError("stored call raised")
        return self.replies[i]


ATTEMPT_SCHEMA = "run_id string, cluster int, attempt int, requested_at timestamp, response string, error string, waited_s double"


def label_clusters(prompts: DataFrame, client_factory: Callable[[], object], max_attempts: int = 3,
                   backoff_s: float = 2.0, partitions: int = 4,
                   request_columns: tuple[str, ...] = ()) -> DataFrame:
    """Call the model once per prompt row (run_id, cluster, prompt), with retries; one output row per attempt.

    The client's ``complete`` gets the prompt, and each of ``request_columns``
    (model options of that row, for example) as a keyword argument.

    ``partitions`` bounds how many executors call the service at once.  The
    result must be stored before it is read (see ``stages.cluster_topics``).
    """
    ship_code(prompts.sparkSession)

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = None
        for pdf in batches:
            rows = []
            for run_id, cluster, prompt, *options in pdf.itertuples(index=False, name=None):
                if client is None:
                    client = client_factory()
                request = dict(zip(request_columns, options))
                for r in run_with_retries(lambda: client.complete(prompt, **request), max_attempts, backoff_s):
                    rows.append({"run_id": run_id, "cluster": int(cluster), **{k: r[k] for k in
                                                             ("attempt", "requested_at", "response", "error",
                                                              "waited_s")}})
            yield pd.DataFrame(rows, columns=["run_id", "cluster", "attempt", "requested_at", "response", "error",
                                              "waited_s"])

    return prompts.select("run_id", "cluster", "prompt", *request_columns).repartition(partitions).mapInPandas(fn, ATTEMPT_SCHEMA)


def label_in_rounds(prompts: DataFrame, client_factory: Callable[[], object], path: str, max_attempts: int = 3,
                    backoff_s: float = 2.0, partitions: int = 4, request_columns: tuple[str, ...] = ()) -> DataFrame:
    """Call the model until every prompt (run_id, cluster, prompt) has a reply that parses or ``max_attempts`` calls.

    Each round makes one call for every prompt that still lacks an answer and
    appends what came of it to the Parquet table at ``path``.  So a lost task
    repeats its own calls of one round at most, and a run that stopped goes on from the stored calls.
    ``calls_made``, the number of a prompt's earlier calls, may be one of the ``request_columns``.
    """
    spark, keys = prompts.sparkSession, ["run_id", "cluster"]
    ship_code(spark)
    spark.createDataFrame([], ATTEMPT_SCHEMA).write.mode("append").parquet(path)
    while True:
        attempts = spark.read.schema(ATTEMPT_SCHEMA).parquet(path)
        known = attempts.withColumn("ok", parse_reply_column(F.col("response"))["ok"]).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("calls_made"), F.max("ok").alias("answered"))
        waiting = (prompts.join(known, on=keys, how="left").fillna({"calls_made": 0, "answered": False})
                   .where(~F.col("answered") & (F.col("calls_made") < max_attempts)))
        if waiting.isEmpty():
            return attempts
        calls = label_clusters(waiting, client_factory, 1, backoff_s, partitions, request_columns).drop("attempt")
        number = waiting.select(*keys, (F.col("calls_made") + 1).cast("int").alias("attempt"))
        calls.join(number, on=keys).select(*attempts.columns).write.mode("append").parquet(path)


NO_CLIENT_ERROR = "no model client configured"


def unsent_attempts(prompts: DataFrame, reason: str = NO_CLIENT_ERROR) -> DataFrame:
    """One failed attempt per prompt row when no call can be made (no client configured).

    A missing client is not a transient failure, so there is no retry and no wait.
    """
    return prompts.select(
        F.col("cluster").cast("int").alias("cluster"), F.lit(1).alias("attempt"),
        F.current_timestamp().alias("requested_at"), F.lit(None).cast("string").alias("response"),
        F.lit(reason).alias("error"), F.lit(0.0).alias("waited_s"))


def replay_labelling(replies: DataFrame, max_attempts: int = 3, backoff_s: float = 2.0) -> DataFrame:
    """Run the retry rules against stored replies, per (run_id, cluster), with a virtual clock.

    Each group holds at most ``max_attempts`` replies (one per attempt), so
    ``applyInPandas`` sees bounded groups.  Output: one row per attempt made,
    with its response and error, and the seconds waited after it.
    """
    ship_code(replies.sparkSession)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("attempt")
        client = ReplayClient([None if pd.isna(r) else r for r in pdf["response"]])
        log = run_with_retries(lambda: client.complete(""), max_attempts, backoff_s, sleep=lambda s: None)
        return pd.DataFrame([{"run_id": pdf["run_id"].iloc[0], "cluster": int(pdf["cluster"].iloc[0]),
                              "attempt": r["attempt"], "response": r["response"], "error": r["error"],
                              "waited_s": r["waited_s"]} for r in log])

    return (replies.select("run_id", "cluster", "attempt", "response")
            .groupBy("run_id", "cluster")
            .applyInPandas(fn, "run_id string, cluster int, attempt int, response string, error string, "
                               "waited_s double"))


def labelling_outcome(attempts: DataFrame) -> DataFrame:
    """Per (run_id, cluster): attempts made, whether one succeeded, and seconds waited."""
    return attempts.groupBy("run_id", "cluster").agg(
        F.max("attempt").cast("int").alias("attempts"),
        F.max(F.coalesce(F.col("error").isNull() & F.col("response").contains("{"), F.lit(False)))
        .alias("succeeded"),
        F.sum("waited_s").cast("long").alias("waited_s"))
