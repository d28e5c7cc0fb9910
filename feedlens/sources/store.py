"""Resumable stage results: a table per run plus a manifest written last.

Each stage result lives in ``<root>/<stage>/<run_id>/`` and is described by a
manifest in ``<root>/<stage>/_manifests/<run_id>/`` holding the parameters,
the upstream run id and the input identity.  The manifest is written only
after the table is complete, so a run stopped mid-write leaves a table no
manifest points to, and it is never reused.  Nothing is deleted or
overwritten: a recomputed stage gets a new run id and a newer manifest,
which is what "overwrites the store" means here.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def input_identity(df: DataFrame) -> str:
    """Identity of a file-backed input: a digest of its files' paths, sizes and times, and its row count."""
    files = df.inputFiles()
    digest = None
    if files:
        # Only the listing is read, not the files' content.
        listed = df.sparkSession.read.format("binaryFile").load(list(files))
        digest = str(listed.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0])
    return json.dumps({"files": len(files), "digest": digest, "rows": df.count()}, sort_keys=True)


def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Rows per table; for Parquet only the footers are read."""
    return {name: table.count() for name, table in tables.items()}


class StageStore:
    """Stage tables and manifests under one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifests(self, stage: str) -> list[dict]:
        path = f"{self.root}/{stage}/_manifests/*"
        try:
            rows = self.spark.read.json(path).collect()
        except Exception:  # no manifest folder yet, or an unreadable one: nothing to reuse
            return []
        return [r.asDict() for r in rows if r["manifest"] is not None]

    def latest(self, stage: str) -> dict | None:
        """The newest manifest of ``stage``, decoded, or None."""
        ms = self._manifests(stage)
        if not ms:
            return None
        m = max(ms, key=lambda r: (r["committed_ns"], r["run_id"]))
        return json.loads(m["manifest"])

    def load(self, stage: str, params: dict, upstream: str | None) -> tuple[dict[str, DataFrame], dict] | None:
        """Tables of the newest result of ``stage`` when its manifest matches and every table reads."""
        m = self.latest(stage)
        if m is None or m["params"] != _canon(params) or m.get("upstream") != upstream:
            return None
        try:
            tables = {name: self.spark.read.parquet(path) for name, path in m["tables"].items()}
            if row_counts(tables) != m.get("rows"):  # files were lost
                return None
            for t in tables.values():
                t.limit(1).collect()
        except Exception:  # unreadable store: recompute
            return None
        return tables, m

    def save(self, stage: str, build, params: dict,
             upstream: str | None) -> tuple[dict[str, DataFrame], dict]:
        """Run ``build(folder)``, which writes the stage's tables into a fresh folder and returns
        their paths by name; then write the manifest and return the stored tables."""
        run_id = uuid.uuid4().hex
        paths = build(f"{self.root}/{stage}/{run_id}")
        tables = {n: self.spark.read.parquet(p) for n, p in paths.items()}
        manifest = {"stage": stage, "run_id": run_id, "params": _canon(params), "upstream": upstream,
                    "tables": dict(paths), "rows": row_counts(tables)}
        self.write_manifest(stage, manifest)
        return tables, manifest

    def write_manifest(self, stage: str, manifest: dict) -> None:
        row = [(manifest["run_id"], time.time_ns(), json.dumps(manifest, sort_keys=True))]
        (self.spark.createDataFrame(row, "run_id string, committed_ns long, manifest string")
         .coalesce(1).write.mode("errorifexists").json(f"{self.root}/{stage}/_manifests/{manifest['run_id']}"))


def _canon(params: dict) -> str:
    return json.dumps(params, sort_keys=True, default=str)


def checkpointed(store: StageStore, stage: str, params: dict, upstream: str | None, reuse: bool,
                 build) -> tuple[dict[str, DataFrame], dict, str]:
    """Reuse the stored result of ``stage`` when asked and valid, else build and store it.

    ``build(folder)`` writes the tables and returns their paths by name.
    Returns (tables, manifest, action) with action 'reused' or 'computed'.
    """
    if reuse:
        got = store.load(stage, params, upstream)
        if got is not None:
            return got[0], got[1], "reused"
    tables, manifest = store.save(stage, build, params, upstream)
    return tables, manifest, "computed"
