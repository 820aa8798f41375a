"""Session helpers: a local session for tests and the shared storage roots.

Jobs write their outputs under a *lake root* and keep streaming checkpoints
under the cluster's ``spark.checkpoint.dir``.  Both are read from the session;
only when a setting is missing (as on a laptop or in tests) is a default
derived from the warehouse directory.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import SparkSession

LAKE_DIR_KEY = "spark.barlake.lake.dir"
CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app: str = "barlake", cores: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All stored instants are UTC; date parts must be taken in UTC too."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def lake_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs (shared storage on a cluster)."""
    root = spark.conf.get(LAKE_DIR_KEY, None)
    if not root:
        root = os.path.join(_strip_scheme(spark.conf.get("spark.sql.warehouse.dir")), "barlake")
        spark.conf.set(LAKE_DIR_KEY, root)
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints; set from the lake root only when unset."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = os.path.join(lake_root(spark), "_checkpoints")
        spark.conf.set(CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return _strip_scheme(root)


def run_id() -> str:
    """A fresh, sortable identifier for one job run (used in output paths)."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder under the lake root that no earlier run has used."""
    return os.path.join(lake_root(spark), *parts, f"v={run_id()}")
