"""Jobs over a folder of feed tables.

Each job takes a Spark session and the folder holding ``casts.parquet``,
``reactions.parquet``, ``cast_vectors.parquet`` and ``topic_replies.parquet``
(and, for the generic vector and text jobs, ``embeddings.parquet`` and
``documents.parquet``), and returns a DataFrame.  Jobs whose purpose is to
store something write into a fresh folder under the warehouse directory and
return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import (audience, clustering, communities, dedupe, embedding, engagement, influence, neighbours, profile,
                                silhouette, stored_runs, threads)
from feedlens.operators import representatives as reps
from feedlens.operators import topics
from feedlens.operators.vector_store import VectorStore
from feedlens.plans import pipeline, stages
from feedlens.sources import ingest
from feedlens.sources.store import StageStore, checkpointed, input_identity
from feedlens.functions.text import clean_text, text_or_placeholder
from feedlens.sources.tables import FeedTables, table_path
from feedlens.sources import sinks
from feedlens.session import new_run_dir, warehouse_dir


def _t(spark: SparkSession, root: str) -> FeedTables:
    return FeedTables(spark, root)


# ---- stage one: engagement and ranking -------------------------------------

def reaction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reactions, likes and recasts per normalised target post key."""
    return engagement.reaction_counts(_t(spark, root).reactions())


def reply_counts(spark: SparkSession, root: str) -> DataFrame:
    """Direct replies per normalised parent post key."""
    return engagement.reply_counts(_t(spark, root).posts())


def post_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Every post row with its counts and weighted engagement score."""
    t = _t(spark, root)
    return engagement.post_engagement(t.posts(), t.reactions())


def user_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-author engagement metrics over posts with text."""
    t = _t(spark, root)
    return engagement.user_metrics(t.posts(), t.reactions())


def active_users(spark: SparkSession, root: str, min_casts: int = 5) -> DataFrame:
    """All authors with at least ``min_casts`` distinct posts with text."""
    t = _t(spark, root)
    return engagement.active_users(engagement.user_metrics(t.posts(), t.reactions()), min_casts)


def top_users_frame(spark: SparkSession, root: str, n: int = 1000, min_casts: int = 5,
                    dedupe_by_key: bool = False) -> DataFrame:
    t = _t(spark, root)
    posts = t.posts()
    if dedupe_by_key:
        posts = dedupe.dedupe_posts_by_key(posts).drop("post_key")
    return engagement.top_users(engagement.user_metrics(posts, t.reactions()), n, min_casts)


def popular_users(spark: SparkSession, root: str, n: int = 1000, min_casts: int = 5) -> DataFrame:
    """Stage one: rank authors by weighted engagement, store top_users and export it as CSV."""
    top = top_users_frame(spark, root, n, min_casts)
    out = new_run_dir(spark, "popular_users")
    stored = sinks.write_table(top, f"{out}/top_users")
    sinks.write_csv(stored, f"{out}/top_users_csv")
    return stored


def popular_users_deduped(spark: SparkSession, root: str, n: int = 1000, min_casts: int = 5) -> DataFrame:
    """Stage one after removing repeated posts by normalised id."""
    return top_users_frame(spark, root, n, min_casts, dedupe_by_key=True)


def top_user_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, score range and post-count spread of the top authors."""
    return engagement.top_user_summary(top_users_frame(spark, root))


def usable_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts with text whose cleaned text is longer than ten characters."""
    t = _t(spark, root)
    return engagement.usable_posts(engagement.post_engagement(t.posts(), t.reactions()))


def posts_of_top_users(spark: SparkSession, root: str) -> DataFrame:
    """The usable, cleaned posts of the top authors: the input to embedding."""
    t = _t(spark, root)
    posts, reactions = t.posts(), t.reactions()
    counts = engagement.engagement_counts(posts, reactions)
    top = engagement.top_users(engagement.user_metrics(posts, reactions, counts))
    return engagement.usable_posts_of_authors(posts, reactions, counts, top)


def user_timeline(spark: SparkSession, root: str, user_id: int = 3) -> DataFrame:
    """One author's usable posts, newest first."""
    t = _t(spark, root)
    return engagement.user_timeline(t.posts(), t.reactions(), user_id)


def viral_posts(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The posts with the highest engagement score."""
    t = _t(spark, root)
    return engagement.viral_posts(t.posts(), t.reactions(), n)


def reply_threads(spark: SparkSession, root: str) -> DataFrame:
    """Whole conversations, rebuilt from reply links, with their size, depth and time span."""
    return threads.reply_threads(_t(spark, root).posts(), new_run_dir(spark, "reply_threads"))


# ---- profiles and checks ----------------------------------------------------

def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, distinct authors and the posts' time span."""
    t = _t(spark, root)
    return profile.dataset_profile(t.posts(), t.reactions())


def approx_dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Dataset profile with sketch-based distinct counts."""
    t = _t(spark, root)
    return profile.approx_dataset_profile(t.posts(), t.reactions())


def approx_top_targets(spark: SparkSession, root: str) -> DataFrame:
    """Posts drawing at least 1% of reactions, from a frequent-items sketch."""
    return profile.approx_top_targets(_t(spark, root).reactions())


def audience_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly audience of every day, from one stored summary per day."""
    t = _t(spark, root)
    summaries = sinks.write_table(audience.daily_summaries(t.posts(), t.reactions()),
                                  f"{new_run_dir(spark, 'audience_over_time')}/days")
    return audience.audience_over_time(summaries)


def author_influence(spark: SparkSession, root: str) -> DataFrame:
    """Every account's influence: attention counts by the influence of those who give it."""
    t = _t(spark, root)
    return influence.influence(influence.engagement_links(t.posts(), t.reactions()), new_run_dir(spark, "author_influence"))


def unmatched_reactions(spark: SparkSession, root: str) -> DataFrame:
    """How many reactions point at no known post."""
    t = _t(spark, root)
    return profile.unmatched_reactions(t.posts(), t.reactions())


def reaction_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Raw reaction types and how each is counted."""
    return profile.reaction_type_mix(_t(spark, root).reactions())


# ---- text ---------------------------------------------------------------------

def clean_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Every post's raw id and cleaned text."""
    p = _t(spark, root).posts()
    return p.select(F.col("Hash").alias("post_hash"), clean_text("Text").alias("cleaned_text"))


def text_or_placeholder_job(spark: SparkSession, root: str) -> DataFrame:
    """Every post's raw id and the text given to an encoder."""
    p = _t(spark, root).posts()
    return p.select(F.col("Hash").alias("post_hash"), text_or_placeholder("Text").alias("embed_input"))


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """The post cleaning rule over long multilingual documents."""
    d = _t(spark, root).table("documents")
    c = clean_text("text")
    return d.select("doc_id", c.alias("cleaned_text")).select(
        "doc_id", "cleaned_text", F.length("cleaned_text").cast("long").alias("chars"),
        (F.length("cleaned_text") > 10).alias("usable"))


def dedupe_posts_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The earliest row per normalised post id."""
    return dedupe.dedupe_posts_by_key(_t(spark, root).posts())


def dedupe_posts_by_text(spark: SparkSession, root: str) -> DataFrame:
    """The earliest post per author and cleaned text."""
    return dedupe.dedupe_posts_by_text(_t(spark, root).posts())


# ---- vectors -------------------------------------------------------------------------

def _clean_vectors(t: FeedTables) -> DataFrame:
    clean, _ = embedding.validate_cast_vectors(t.cast_vectors())
    return clean


def _top_posts(t: FeedTables, n: int = 1000, min_casts: int = 5) -> DataFrame:
    posts, reactions = t.posts(), t.reactions()
    counts = engagement.engagement_counts(posts, reactions)
    top = engagement.top_users(engagement.user_metrics(posts, reactions, counts), n, min_casts)
    return engagement.usable_posts_of_authors(posts, reactions, counts, top)


def stored_vector_width(t: FeedTables, model: str = embedding.DEFAULT_MODEL) -> int | None:
    """Width of ``model``'s validated stored vectors (its modal length), from one aggregate of the vector table."""
    r = embedding.modal_lengths(t.cast_vectors()).where(F.col("model") == model).first()
    return None if r is None else int(r["modal_len"])


def stored_user_vectors(t: FeedTables, model: str = embedding.DEFAULT_MODEL) -> DataFrame:
    rows = embedding.attach_vectors(_top_posts(t), embedding.latest_vectors(_clean_vectors(t), model))
    return embedding.mean_vectors(rows, "user_id", width=stored_vector_width(t, model))


def ingest_cast_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Validate stored post vectors; store the clean table and a quarantine with reasons."""
    clean, quarantine = embedding.validate_cast_vectors(_t(spark, root).cast_vectors())
    out = new_run_dir(spark, "ingest_cast_vectors")
    sinks.write_table(quarantine, f"{out}/quarantine")
    return sinks.write_table(clean, f"{out}/cast_vectors")


def user_vectors_from_stored(spark: SparkSession, root: str) -> DataFrame:
    """Mean stored post vector per top author."""
    return stored_user_vectors(_t(spark, root))


def author_vectors_all(spark: SparkSession, root: str) -> DataFrame:
    """Mean stored post vector for every author with one."""
    t = _t(spark, root)
    posts, reactions = t.posts(), t.reactions()
    usable = engagement.usable_posts(engagement.post_engagement(posts, reactions))
    rows = embedding.attach_vectors(usable.where(F.col("user_id").isNotNull()),
                                    embedding.latest_vectors(_clean_vectors(t)))
    return embedding.mean_vectors(rows, "user_id", width=stored_vector_width(t))


def embedding_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Authors and post rows that received vectors, and the width."""
    return embedding.embedding_coverage(stored_user_vectors(_t(spark, root)))


def embed_text(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length vectors of every usable post, from the hashing encoder."""
    usable = usable_posts(spark, root)
    return embedding.embed_text(usable, embedding.HashingEncoder()).select("post_key", "embedding")


def embed_users(spark: SparkSession, root: str) -> DataFrame:
    """Stage two: encode the top authors' usable posts, average per author, store and read back."""
    return stages.embed_users(_top_posts(_t(spark, root)), embedding.HashingEncoder(),
                              new_run_dir(spark, "embed_users"))


def embed_feed_incrementally(spark: SparkSession, root: str, encoder=embedding.HashingEncoder()) -> DataFrame:
    """A vector for every usable post, as if the feed grew month by month, with each text encoded once."""
    out = new_run_dir(spark, "embed_feed_incrementally")
    store = VectorStore(f"{out}/store", encoder, pipeline.describe(encoder))
    return stages.embed_by_month(usable_posts(spark, root), store, out)


def store_user_vectors(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Store author vectors and the centres of their k-means clustering; return the vectors read back."""
    vectors = stored_user_vectors(_t(spark, root)).persist()
    n = vectors.count()
    out = new_run_dir(spark, "store_user_vectors")
    stored = sinks.write_vectors(vectors, f"{out}/user_vectors")
    if n:
        _, centers, _ = clustering.kmeans(vectors, min(k, n))
        sinks.write_vectors(centers, f"{out}/centers", id_col="cluster")
    return stored


# ---- clustering ----------------------------------------------------------------------

def kmeans_fixed_k(spark: SparkSession, root: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Top authors clustered by their mean vectors at a given k, with each cluster's centre."""
    vectors = stored_user_vectors(_t(spark, root)).persist()
    n = vectors.count()
    assignments, centers, _ = clustering.kmeans(vectors, min(k, n), seed=seed)
    j = clustering.attach_counts(assignments, vectors).join(F.broadcast(centers), on="cluster")
    return j.select("user_id", "cluster", "embedded_posts", "center")


def assign_all_authors(spark: SparkSession, root: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Every author placed in the nearest of the clusters found for the top authors."""
    t = _t(spark, root)
    vectors = sinks.write_table(author_vectors_all(spark, root), f"{new_run_dir(spark, 'assign_all_authors')}/vectors")
    top = engagement.top_users(engagement.user_metrics(t.posts(), t.reactions()))
    fitted = vectors.join(F.broadcast(top.select("user_id")), on="user_id", how="left_semi").persist()
    return clustering.place_all(vectors, fitted, min(k, fitted.count()), seed)


def similar_authors(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n authors whose mean post vectors are closest to each author's, by an index of cells."""
    out = new_run_dir(spark, "similar_authors")
    vectors = sinks.write_table(author_vectors_all(spark, root), f"{out}/vectors")
    return neighbours.nearest_neighbours(vectors, n, out)


def _embeddings(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).table("embeddings")


def kmeans_on_embeddings(spark: SparkSession, root: str, k: int = 10, seed: int = 42) -> DataFrame:
    """k-means over the given vector table: cluster and squared distance per point."""
    v = _embeddings(spark, root).where(F.col("embedding").isNotNull())
    assignments, _, _ = clustering.kmeans(v, k, id_col="vec_id", seed=seed)
    return assignments.select("vec_id", "cluster", F.col("dist2").alias("cost_share"))


def silhouette_given_labels(spark: SparkSession, root: str) -> DataFrame:
    """Mean Euclidean silhouette of the given labels."""
    pts = silhouette.labelled_points(_embeddings(spark, root), "vec_id", "embedding", "label")
    return silhouette.silhouette_score(pts).select("silhouette_score", "points", "clusters")


def silhouette_per_point(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette a, b and s of every point under the given labels."""
    pts = silhouette.labelled_points(_embeddings(spark, root), "vec_id", "embedding", "label")
    vals = silhouette.silhouette_values(pts)
    return vals.select(F.col("id").alias("vec_id"), "label", "a", "b", "s")


def silhouette_estimate(spark: SparkSession, root: str, max_anchors: int = 1000, seed: int = 42) -> DataFrame:
    """Mean silhouette over a uniform sample of at most ``max_anchors`` anchor points."""
    pts = silhouette.labelled_points(_embeddings(spark, root), "vec_id", "embedding", "label").persist()
    n = pts.count()
    anchors = silhouette.sample_anchors(pts, max_anchors, seed)
    vals = silhouette.silhouette_values(pts, anchors)
    m = silhouette.mean_silhouette(vals)
    return m.select("silhouette_score", F.col("anchors").cast("long"), F.lit(n).cast("long").alias("points"),
                    (F.col("anchors") < F.lit(n)).alias("is_estimate"))


def sweep_k(spark: SparkSession, root: str, k_min: int = 5, k_max: int = 20) -> DataFrame:
    """k-means for each k in the range, scored by silhouette; marks the best k."""
    table, _ = clustering.sweep_k(stored_user_vectors(_t(spark, root)), k_min, k_max)
    return table


def layout_pca(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic two-dimensional projection of author vectors."""
    return clustering.layout_pca(stored_user_vectors(_t(spark, root))).select(
        "user_id", "x", "y", "embedded_posts")


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Members per given label."""
    return clustering.cluster_sizes(_embeddings(spark, root), "label")


def cluster_users(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """Stage three: choose k when unset, cluster author vectors, store every output."""
    vectors = stored_user_vectors(_t(spark, root))
    result = stages.cluster_users(vectors, new_run_dir(spark, "cluster_users"), k=k)
    return result["assignments"]


def cluster_users_estimated(spark: SparkSession, root: str, max_anchors: int = 4000) -> DataFrame:
    """Stage three over every author, with k chosen from estimated silhouettes."""
    out = new_run_dir(spark, "cluster_users_estimated")
    vectors = sinks.write_table(author_vectors_all(spark, root), f"{out}/vectors")
    return stages.cluster_users(vectors, out, max_anchors=max_anchors)["assignments"]


# ---- stored clustering and labelling runs ------------------------------------------------

def cluster_drift(spark: SparkSession, root: str) -> DataFrame:
    """How authors moved between clusters from each stored run to the next."""
    return stored_runs.cluster_drift(_t(spark, root).table("cluster_runs"))


def cluster_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Likes, recasts and replies between the members of each pair of stored clusters."""
    t = _t(spark, root)
    return stored_runs.cluster_interactions(t.posts(), t.reactions(), t.table("cluster_runs"))


def cluster_keywords(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The words that set each stored cluster's members apart."""
    t = _t(spark, root)
    return stored_runs.cluster_keywords(t.posts(), t.table("cluster_runs"), n)


def topic_label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far repeated labelling runs of a clustering agree on topic labels."""
    return stored_runs.topic_label_agreement(_t(spark, root).table("label_runs"))


def topic_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many clusters discuss each topic, with nearly equal labels counted together."""
    return stored_runs.topic_reach(_t(spark, root).table("label_runs"), new_run_dir(spark, "topic_reach"))


def community_history(spark: SparkSession, root: str) -> DataFrame:
    """Lasting ids for the clusters of all stored runs."""
    return communities.community_history(_t(spark, root).table("cluster_runs"), new_run_dir(spark, "community_history"))


# ---- ingestion ------------------------------------------------------------------------

def ingest_casts(spark: SparkSession, root: str) -> DataFrame:
    """Check, normalise and store the raw posts."""
    return ingest.ingest_casts(spark, table_path(root, "casts"), f"{new_run_dir(spark, 'ingest_casts')}/posts")


def ingest_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Check, normalise and store the raw reactions."""
    return ingest.ingest_reactions(spark, table_path(root, "reactions"),
                                   f"{new_run_dir(spark, 'ingest_reactions')}/reactions")


# ---- representatives and topics ---------------------------------------------------------

def top_posts_per_user(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each top author's n most engaging usable posts."""
    ranked = reps.top_posts_per_user(_top_posts(_t(spark, root)), n)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), *reps.POST_FIELDS)


def _clusters_for_representatives(spark: SparkSession, t: FeedTables, k: int, out: str):
    """Stages one to three at a given k, with the encoder that also embeds the posts compared with the centres."""
    vectors = stages.embed_users(_top_posts(t), embedding.HashingEncoder(), f"{out}/vectors")
    result = stages.cluster_users(vectors, f"{out}/clusters", k=k)
    return result["assignments"], result["centers"]


def representative_posts(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Stage four over a k-means clustering of the top authors: each cluster's representatives."""
    t = _t(spark, root)
    out = new_run_dir(spark, "representative_posts")
    assignments, centers = _clusters_for_representatives(spark, t, k, out)
    return stages.representative_posts(_top_posts(t), assignments, centers, embedding.HashingEncoder(),
                                       f"{out}/representatives")


def _configured_client(spark: SparkSession):
    """The model client factory named by ``spark.feedlens.llm.client`` ('module:callable'), or None."""
    ref = spark.conf.get("spark.feedlens.llm.client", None)
    if not ref:
        return None
    import importlib
    mod, _, attr = ref.partition(":")
    return getattr(importlib.import_module(mod), attr)


def _topics_result(spark: SparkSession, root: str, k: int, which: str) -> DataFrame:
    """Stages one to five over a k-means clustering at ``k``; returns the stored ``which`` table.

    Without a configured client no call is made: every cluster's prompt is
    still built and stored, and each cluster keeps one failed attempt saying
    why, so the attempt log and the parsed topics still have a row per cluster.
    """
    client = _configured_client(spark)
    t = _t(spark, root)
    out = new_run_dir(spark, f"cluster_topics_{which}")
    run_id = out.rsplit("/", 1)[1]
    assignments, centers = _clusters_for_representatives(spark, t, k, out)
    chosen = stages.representative_posts(_top_posts(t), assignments, centers, embedding.HashingEncoder(),
                                         f"{out}/representatives")
    if client is not None:
        return stages.cluster_topics(chosen, client, f"{out}/topics", run_id=run_id)[which]
    prompts = sinks.write_table(topics.cluster_prompts(chosen), f"{out}/topics/prompts")
    attempts = sinks.write_table(topics.unsent_attempts(prompts).withColumn("run_id", F.lit(run_id)),
                                 f"{out}/topics/attempts")
    if which == "attempts":
        return attempts
    return sinks.write_table(topics.parse_topics(attempts), f"{out}/topics/topics")


def label_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Every model call made for each cluster's prompt, failures included, one row per attempt."""
    return _topics_result(spark, root, k, "attempts")


def cluster_topics(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Stage five end to end: the parsed theme and topics of every cluster, or why it has none."""
    return _topics_result(spark, root, k, "topics")


def parse_topics(spark: SparkSession, root: str) -> DataFrame:
    """Stored model replies parsed into a theme and topics per run and cluster; written as JSON lines."""
    parsed = topics.parse_topics(_t(spark, root).topic_replies())
    out = new_run_dir(spark, "parse_topics")
    stored = sinks.write_table(parsed, f"{out}/topics")
    sinks.write_json_lines(stored, f"{out}/topics_json")
    return stored


def theme_summary(spark: SparkSession, root: str) -> DataFrame:
    """Theme and topic labels per labelled cluster; exported as CSV."""
    themes = topics.theme_summary(topics.parse_topics(_t(spark, root).topic_replies()))
    out = new_run_dir(spark, "theme_summary")
    stored = sinks.write_table(themes, f"{out}/themes")
    sinks.write_csv(stored, f"{out}/themes_csv")
    return stored


def label_clusters_scripted(spark: SparkSession, root: str) -> DataFrame:
    """The retry rules replayed against stored replies: attempts, success and waiting per cluster."""
    out = new_run_dir(spark, "label_clusters_scripted")
    attempts = sinks.write_table(topics.replay_labelling(_t(spark, root).topic_replies()), f"{out}/attempts")
    parsed = sinks.write_table(topics.parse_topics(attempts), f"{out}/topics")
    sinks.write_table(topics.theme_summary(parsed), f"{out}/themes")
    return topics.labelling_outcome(attempts)


# ---- whole pipeline and resumption -------------------------------------------------------

def _store_root(spark: SparkSession, root: str, name: str) -> str:
    import hashlib
    return f"{warehouse_dir(spark)}/{name}/{hashlib.sha1(root.encode()).hexdigest()[:16]}"


def run_all_stages(spark: SparkSession, root: str) -> DataFrame:
    """Run all five stages with the default configuration; report each stage's action."""
    cfg = pipeline.PipelineConfig(client_factory=_configured_client(spark))
    result = pipeline.run_pipeline(spark, table_path(root, "casts"), table_path(root, "reactions"),
                                   f"{new_run_dir(spark, 'run_all_stages')}/store", cfg)
    return result["report"]


def resume_popular_users(spark: SparkSession, root: str, n: int = 1000, min_casts: int = 5) -> DataFrame:
    """Stage one, reusing its stored result when it matches the inputs and parameters."""
    t = _t(spark, root)
    posts, reactions = t.posts(), t.reactions()
    store = StageStore(spark, _store_root(spark, root, "resume_popular_users"))
    params = {"n": n, "min_casts": min_casts, "posts": input_identity(posts), "reactions": input_identity(reactions)}
    tables, _, _ = checkpointed(store, "top_users", params, None, True, lambda d: (
        stages.popular_users(posts, reactions, d, n, min_casts), {"top_users": f"{d}/top_users"})[1])
    return tables["top_users"]


def resume_all_stages(spark: SparkSession, root: str) -> DataFrame:
    """Run the pipeline with every reuse flag set; the report tells which stages were reused."""
    cfg = pipeline.PipelineConfig(client_factory=_configured_client(spark),
                                  reuse={s: True for s in pipeline.STAGES})
    result = pipeline.run_pipeline(spark, table_path(root, "casts"), table_path(root, "reactions"),
                                   _store_root(spark, root, "resume_all_stages"), cfg)
    return result["report"]
