"""The five stages of the analysis, each a function from DataFrames to stored tables.

1. popular_users: rank authors by weighted engagement.
2. embed_users: encode the top authors' usable posts and average them per author.
3. cluster_users: choose k when unset, cluster the author vectors, lay them out.
4. representative_posts: per cluster, the sampled members' most engaging posts nearest the centre.
5. cluster_topics: ask a language model for each cluster's theme and topics.

Every stage writes its outputs into the folder it is given and returns them
read back from storage, so later stages never recompute earlier lineage
(and never re-run an encoder or a model call).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import clustering, embedding, engagement
from feedlens.operators import representatives as reps
from feedlens.operators import topics as topics_ops
from feedlens.operators import kmeans as km
from feedlens.operators.vector_store import VectorStore
from feedlens.sources import sinks


def popular_users(posts: DataFrame, reactions: DataFrame, out_dir: str, n: int = 1000,
                  min_casts: int = 5) -> DataFrame:
    """Stage one: store the top authors as a table and a CSV export."""
    top = engagement.top_users(engagement.user_metrics(posts, reactions), n, min_casts)
    stored = sinks.write_table(top, f"{out_dir}/top_users")
    sinks.write_csv(stored, f"{out_dir}/top_users_csv")
    return stored


def embed_users(posts_of_top: DataFrame, encoder, out_dir: str, batch_size: int = 32) -> DataFrame:
    """Stage two: post vectors are stored first, so the encoder runs once; their means per author follow."""
    post_vectors = embedding.embed_text(posts_of_top, encoder, batch_size=batch_size).select(
        "user_id", "post_key", "embedding")
    stored = sinks.write_table(post_vectors, f"{out_dir}/post_vectors")
    first = stored.select(F.size("embedding").alias("w")).first()
    width = None if first is None else first["w"]
    means = embedding.mean_vectors(stored, "user_id", width=width) if width else embedding.mean_vectors(
        stored, "user_id")
    return sinks.write_vectors(means, f"{out_dir}/user_vectors")


def embed_by_month(usable: DataFrame, store: VectorStore, out_dir: str) -> DataFrame:
    """A vector for every usable post, taken in month by month: (post_key, month, encoded_in, embedding).

    Each month's run sends only texts to the encoder that no earlier one has
    sent.  ``encoded_in`` is the month whose run encoded the text.
    """
    posts = sinks.write_table(usable.select("post_key", F.trunc("datetime", "month").alias("month"), "cleaned_text"), f"{out_dir}/posts")
    # One row a month.
    for (month,) in posts.select("month").distinct().orderBy("month").collect():
        store.add(posts.where(F.col("month").eqNullSafe(F.lit(month).cast("date"))), "cleaned_text", month)
    return sinks.write_table(store.attach(posts, "cleaned_text").select("post_key", "month", "encoded_in", "embedding"),
                             f"{out_dir}/post_vectors")


def cluster_users(vectors: DataFrame, out_dir: str, k: int | None = None, k_min: int = 5, k_max: int = 20,
                  n_init: int = 10, seed: int = 42,
                  max_anchors: int | None = None) -> dict[str, DataFrame | int | None]:
    """Stage three: k_scores (when k is unset), centres, assignments (table and CSV), then the layout.

    When k is unset the sweep's own fit at the chosen k is reused, not refit;
    ``max_anchors`` makes its silhouettes estimates.  With too few different
    vectors for any k of the range, all users form one cluster.
    The layout is written only after the clustering is stored, and only when
    there are at least three authors.
    """
    spark = vectors.sparkSession
    vectors = vectors.persist()
    n = vectors.count()
    out: dict[str, DataFrame | int | None] = {"k_scores": None, "layout": None}
    if k is None:
        k_scores, fits = clustering.sweep_k(vectors, k_min, k_max, n_init=n_init, seed=seed,
                                            max_anchors=max_anchors)
        out["k_scores"] = sinks.write_table(k_scores, f"{out_dir}/k_scores")
        sinks.write_csv(out["k_scores"], f"{out_dir}/k_scores_csv")
        k = clustering.best_k(out["k_scores"])
        fit = fits.get(k)
        if fit is None:
            fit = km.fit_many(km.prepare_points(vectors, "user_id", "embedding"), [1], n_init=1, seed=seed)[1]
    else:
        points = km.prepare_points(vectors, "user_id", "embedding")
        fit = km.fit_many(points, [min(k, n)], n_init=n_init, seed=seed)[min(k, n)]
    out["k"] = fit.k
    out["centers"] = sinks.write_vectors(km.centers_frame(spark, fit), f"{out_dir}/centers", id_col="cluster")
    assigned = clustering.attach_counts(clustering.assignments_for(vectors, fit), vectors)
    stored = sinks.write_table(assigned.select("user_id", "cluster", "embedded_posts"), f"{out_dir}/assignments")
    sinks.write_csv(stored, f"{out_dir}/assignments_csv")
    out["assignments"] = stored
    if n >= 3:
        layout = clustering.layout_pca(vectors).select("user_id", "x", "y")
        layout = layout.join(stored, on="user_id", how="left").select(
            "x", "y", "cluster", "user_id", "embedded_posts")
        out["layout"] = sinks.write_table(layout, f"{out_dir}/layout")
        sinks.write_csv(out["layout"], f"{out_dir}/layout_csv")
    return out


def representative_posts(posts_of_top: DataFrame, assignments: DataFrame, centers: DataFrame, encoder,
                         out_dir: str, users_per_cluster: int = 5, posts_per_user: int = 10,
                         posts_per_cluster: int = 5, seed: int = 42) -> DataFrame:
    """Stage four: sample members per cluster, take their most engaging posts, re-encode, keep the nearest.

    Representatives come only from the sampled members' candidates.  The
    candidates are at most clusters x users x posts rows, so re-encoding them
    is cheap; the JSON export lists every cluster, with [] when it has none.
    """
    sampled = reps.sample_users(assignments, users_per_cluster, seed)
    # At most k x users_per_cluster authors: bounded by the parameters, so broadcast.
    cand = posts_of_top.join(F.broadcast(sampled.select("user_id")), on="user_id", how="left_semi")
    cand = reps.top_posts_per_user(cand, posts_per_user)
    cand = embedding.embed_text(cand, encoder, rebalance=False)
    scored = reps.center_similarity(cand, sampled, centers)
    chosen = reps.top_posts_per_cluster(scored, posts_per_cluster)
    stored = sinks.write_table(chosen, f"{out_dir}/representatives")
    sinks.write_json_lines(reps.representatives_by_cluster(stored, centers), f"{out_dir}/representatives_json")
    return stored


def finish_labelling(prompts: DataFrame, client_factory, attempts_path: str, out_dir: str, max_attempts: int = 3,
                     backoff_s: float = 2.0, request_columns: tuple[str, ...] = ()) -> DataFrame:
    """Go on with a labelling run from the calls stored at ``attempts_path``, and store topics for its labelled clusters.

    One row per prompt: run_id, cluster, stored_calls (found there), new_calls, cluster_theme, topics and error.
    """
    keys = ["run_id", "cluster"]
    found = sinks.write_table(prompts.sparkSession.read.schema(topics_ops.ATTEMPT_SCHEMA).parquet(attempts_path).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("stored_calls")), f"{out_dir}/found")
    attempts = topics_ops.label_in_rounds(prompts, client_factory, attempts_path, max_attempts, backoff_s,
                                          request_columns=request_columns)
    parsed = sinks.write_table(topics_ops.parse_topics(attempts), f"{out_dir}/topics")
    sinks.write_json_lines(parsed.where(F.col("error").isNull()), f"{out_dir}/topics_json")
    calls = attempts.groupBy(*keys).agg(F.count(F.lit(1)).alias("calls"))
    stored = F.coalesce("stored_calls", F.lit(0))
    return (parsed.join(calls, on=keys).join(found, on=keys, how="left")
            .select(*keys, stored.cast("int").alias("stored_calls"), (F.col("calls") - stored).cast("int").alias("new_calls"),
                    "cluster_theme", "topics", "error"))


def cluster_topics(representatives: DataFrame, client_factory, out_dir: str, run_id: str,
                   max_attempts: int = 3, backoff_s: float = 2.0) -> dict[str, DataFrame] | None:
    """Stage five: prompts, model calls with retries (stored at once), parsed topics and themes.

    Returns None (stage skipped) when no client is configured.
    """
    if client_factory is None:
        return None
    prompts = topics_ops.cluster_prompts(representatives).withColumn("run_id", F.lit(run_id))
    return label_prompts(prompts, client_factory, out_dir, max_attempts, backoff_s)


def label_prompts(prompts: DataFrame, client_factory, out_dir: str, max_attempts: int = 3, backoff_s: float = 2.0,
                  request_columns: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Send prompts (run_id, cluster, prompt) to a model and store calls, topics and themes.

    Calls are stored round by round, so after a stop only unanswered prompts are
    sent again (see ``topics.label_in_rounds``).
    Failed clusters keep a row with an error in ``topics`` and are left out of
    ``themes`` and the exports.
    """
    prompts = sinks.write_table(prompts, f"{out_dir}/prompts")
    attempts = topics_ops.label_in_rounds(prompts, client_factory, f"{out_dir}/attempts", max_attempts, backoff_s,
                                          request_columns=request_columns)
    parsed = sinks.write_table(topics_ops.parse_topics(attempts), f"{out_dir}/topics")
    sinks.write_json_lines(parsed.where(F.col("error").isNull()), f"{out_dir}/topics_json")
    themes = sinks.write_table(topics_ops.theme_summary(parsed), f"{out_dir}/themes")
    sinks.write_csv(themes, f"{out_dir}/themes_csv")
    return {"prompts": prompts, "attempts": attempts, "topics": parsed, "themes": themes}
