"""All five stages under one configuration, each resumable from its stored result.

A stage is reused only when its reuse flag is set and its newest stored
result is readable and was made with the same parameters from the same
upstream result; otherwise it is computed and stored under a new run id,
which in turn makes every later stage recompute.  Topics are skipped when
no model client is configured, and stored only when a cluster was labelled.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedlens.operators import embedding, engagement
from feedlens.plans import stages
from feedlens.sources.store import StageStore, checkpointed, input_identity, row_counts
from feedlens.sources.tables import read_posts, read_reactions

STAGES = ("top_users", "user_vectors", "clusters", "representatives", "topics")


@dataclass
class PipelineConfig:
    """Options of a pipeline run; the model client's credentials stay inside ``client_factory``."""
    n: int = 1000
    min_casts: int = 5
    k: int | None = None
    k_min: int = 5
    k_max: int = 20
    n_init: int = 10
    users_per_cluster: int = 5
    posts_per_user: int = 10
    posts_per_cluster: int = 5
    seed: int = 42
    encoder: object = field(default_factory=embedding.HashingEncoder)
    client_factory: object = None
    reuse: dict = field(default_factory=dict)

    def reuse_of(self, stage: str) -> bool:
        return bool(self.reuse.get(stage, False))


def describe(obj) -> str:
    """What an encoder or client factory is, for manifests.

    Its ``identity`` attribute says which model and options it stands for.
    Without one, a module's function or class is known by its name.  Anything
    else could hide other options behind the same name, so it never equals an
    earlier one and its stage is computed again.
    """
    if obj is None:
        return "none"
    named = obj if hasattr(obj, "__qualname__") else type(obj)
    name = f"{named.__module__}.{named.__qualname__}"
    identity = getattr(obj, "identity", None)
    if identity is not None:
        return f"{name}:{identity}"
    if named is obj and "<" not in name:
        return name
    return f"{name}:{uuid.uuid4().hex}"


def run_pipeline(spark: SparkSession, posts_path: str, reactions_path: str, store_root: str,
                 config: PipelineConfig | None = None) -> dict:
    """Run or resume every stage; returns the stage tables and a ``report`` (stage, action, run_id)."""
    cfg = config or PipelineConfig()
    store = StageStore(spark, store_root)
    posts, reactions = read_posts(spark, posts_path), read_reactions(spark, reactions_path)
    report: list[tuple[str, str, str | None]] = []
    out: dict = {}

    counts = engagement.engagement_counts(posts, reactions).persist()
    p1 = {"n": cfg.n, "min_casts": cfg.min_casts, "posts": input_identity(posts),
          "reactions": input_identity(reactions)}
    t1, m1, a1 = checkpointed(store, "top_users", p1, None, cfg.reuse_of("top_users"), lambda d: (
        stages.popular_users(posts, reactions, d, cfg.n, cfg.min_casts), {"top_users": f"{d}/top_users"})[1])
    report.append(("top_users", a1, m1["run_id"]))
    out["top_users"] = t1["top_users"]

    # Read by the vectors and again by the representatives.
    posts_of_top = engagement.usable_posts_of_authors(posts, reactions, counts, out["top_users"]).persist()
    p2 = {"encoder": describe(cfg.encoder)}
    t2, m2, a2 = checkpointed(store, "user_vectors", p2, m1["run_id"], cfg.reuse_of("user_vectors"), lambda d: (
        stages.embed_users(posts_of_top, cfg.encoder, d),
        {"user_vectors": f"{d}/user_vectors", "post_vectors": f"{d}/post_vectors"})[1])
    report.append(("user_vectors", a2, m2["run_id"]))
    out["user_vectors"] = t2["user_vectors"]

    p3 = {"k": cfg.k, "k_min": cfg.k_min, "k_max": cfg.k_max, "n_init": cfg.n_init, "seed": cfg.seed}

    def build3(d):
        r = stages.cluster_users(out["user_vectors"], d, cfg.k, cfg.k_min, cfg.k_max, cfg.n_init, cfg.seed)
        paths = {"assignments": f"{d}/assignments", "centers": f"{d}/centers"}
        if r["k_scores"] is not None:
            paths["k_scores"] = f"{d}/k_scores"
        if r["layout"] is not None:
            paths["layout"] = f"{d}/layout"
        return paths

    t3, m3, a3 = checkpointed(store, "clusters", p3, m2["run_id"], cfg.reuse_of("clusters"), build3)
    report.append(("clusters", a3, m3["run_id"]))
    out.update(t3)

    p4 = {"users_per_cluster": cfg.users_per_cluster, "posts_per_user": cfg.posts_per_user,
          "posts_per_cluster": cfg.posts_per_cluster, "seed": cfg.seed, "encoder": describe(cfg.encoder)}
    t4, m4, a4 = checkpointed(store, "representatives", p4, m3["run_id"], cfg.reuse_of("representatives"),
                              lambda d: (stages.representative_posts(
                                  posts_of_top, out["assignments"], out["centers"], cfg.encoder, d,
                                  cfg.users_per_cluster, cfg.posts_per_user, cfg.posts_per_cluster, cfg.seed),
                                  {"representatives": f"{d}/representatives"})[1])
    report.append(("representatives", a4, m4["run_id"]))
    out["representatives"] = t4["representatives"]
    posts_of_top.unpersist()

    if cfg.client_factory is None:
        report.append(("topics", "skipped", None))
    else:
        p5 = {"client": describe(cfg.client_factory)}
        got = store.load("topics", p5, m4["run_id"]) if cfg.reuse_of("topics") else None
        if got is not None:
            out.update(got[0])
            report.append(("topics", "reused", got[1]["run_id"]))
        else:
            run_dir_id = f"{m4['run_id']}-topics"
            folder = f"{store.root}/topics/{uuid.uuid4().hex}"
            r = stages.cluster_topics(out["representatives"], cfg.client_factory, folder, run_dir_id)
            out.update(r)
            labelled = r["topics"].where(F.col("error").isNull()).limit(1).count() > 0
            run_id = None
            if labelled:
                manifest = {"stage": "topics", "run_id": folder.rsplit("/", 1)[1], "params": _canon(p5),
                            "upstream": m4["run_id"], "rows": row_counts(r),
                            "tables": {n: f"{folder}/{n}" for n in ("prompts", "attempts", "topics", "themes")}}
                store.write_manifest("topics", manifest)
                run_id = manifest["run_id"]
            report.append(("topics", "computed", run_id))
    counts.unpersist()
    out["report"] = spark.createDataFrame(report, "stage string, action string, run_id string")
    return out


def _canon(params: dict) -> str:
    import json
    return json.dumps(params, sort_keys=True, default=str)
