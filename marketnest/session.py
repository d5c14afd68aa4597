"""Session defaults and the shared scratch folder that jobs write intermediate tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every marketnest job relies on: UTC session time, adaptive execution with
# partition coalescing and skew-join splitting, and timestamp-without-zone Parquet reads.
# ``build_session`` applies them; values passed in its ``conf`` argument take precedence.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "marketnest", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with marketnest's settings plus ``conf``.

    ``master`` is only needed outside a cluster launcher, e.g. ``local[8]`` on a laptop.
    The Spark UI is off unless ``conf`` turns it on.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_work_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage (HDFS, S3, ...). Only a local-mode
    session without the setting gets a fresh private folder, which is then registered as
    its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for marketnest jobs on a cluster")
    root = tempfile.mkdtemp(prefix="marketnest-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name, unique to this call, under the shared work root. Nothing is created."""
    return os.path.join(shared_work_root(spark), f"{purpose}-{uuid.uuid4().hex}")
