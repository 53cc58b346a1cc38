"""Session settings the operators rely on, and shared work folders.

Dates and days are UTC, so the session time zone must be UTC. Output folders
for jobs live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); a folder is only chosen here when none is set.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

_FALLBACK = "caseworks-work"


def build_session(master: str | None = None, app_name: str = "caseworks", **conf) -> SparkSession:
    """A session with UTC time, adaptive execution and skew-join splitting."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.ui.enabled": "false",
        # Checkpoint files of ordered computations are removed once unused.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Makes a session fit for the operators: UTC dates, adaptive plans, and
    JSON objects with repeated field names."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints.

    Uses ``spark.checkpoint.dir`` when set. A local session without it gets a
    folder inside the warehouse location, registered as the checkpoint folder.
    On a cluster that folder may lie on one machine's disk, so there the
    setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        context = spark.sparkContext
    except Exception:  # a remote session has no local SparkContext
        context = None
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    base = warehouse.rstrip("/") + "/" + _FALLBACK
    if context is not None:
        context.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder of its own for one run of ``job``. A rerun with the same
    ``run_id`` overwrites only that folder."""
    return f"{shared_dir(spark).rstrip('/')}/{job}/{run_id or uuid.uuid4().hex}"
