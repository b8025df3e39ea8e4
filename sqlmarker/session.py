"""Session helpers: Spark settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects; they are applied only where the session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Submitted SQL must not read arbitrary files through `SELECT * FROM parquet.`path``.
    "spark.sql.runSQLOnFiles": "false",
}


def build_session(master: str = "local[*]", app_name: str = "sqlmarker", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply RECOMMENDED_CONF to a running session for keys that are still unset."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        except Exception:
            pass
    # Submitted statements never read files directly, whatever the session said.
    spark.conf.set("spark.sql.runSQLOnFiles", "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names durable shared storage and is always read
    from the session, and a cluster session without it is an error.  Only in a
    local session with the setting unset is a fresh folder made and recorded
    in the session, so every later call agrees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is unset: on a cluster it must name shared, durable storage "
                "that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="sqlmarker-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root for tables that jobs write."""
    return "/".join([checkpoint_root(spark), "sqlmarker", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the checkpoint root (one per run)."""
    return work_path(spark, *parts, uuid.uuid4().hex)
