"""Spark session settings and the shared folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes (broadcasting only sides measured small) and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

WAREHOUSE_KEY = "spark.feedlens.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "feedlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings above; ``master`` is left to spark-submit when None."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    v = spark.conf.get(key, None)
    if v:
        return v
    return spark.sparkContext.getConf().get(key, None) or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with none set, a fresh temporary folder is used; on a
    cluster an unset folder is an error, because a machine-local folder would
    not survive the loss of that machine.
    """
    d = _conf(spark, "spark.checkpoint.dir")
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="feedlens-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def warehouse_dir(spark: SparkSession) -> str:
    """Folder for stage tables, manifests and exports.

    ``spark.feedlens.warehouse.dir`` when set, else a ``feedlens`` folder inside the
    shared checkpoint folder.
    """
    d = _conf(spark, WAREHOUSE_KEY)
    if d:
        return d.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/feedlens"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, for a job's outputs."""
    return f"{warehouse_dir(spark)}/runs/{job}/{uuid.uuid4().hex}"


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Jobs that run pandas UDFs call this; it zips the installed ``feedlens``
    package and adds it with ``addPyFile``, as ``--py-files`` would.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_feedlens_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="feedlens-code-"), "feedlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    sc._feedlens_shipped = True
