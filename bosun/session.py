"""Spark session settings the library relies on."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job expects: UTC instants, adaptive execution (runtime
# broadcast decisions from measured sizes, skew-join splitting, partition
# coalescing) and JSON objects with repeated keys accepted (last one wins).
# The JVM doesn't compile methods of more than 8000 bytes; parsing a feed in one
# such method takes twice as long as in several smaller ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "bosun", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for bosun jobs.

    The web UI is disabled. When the cluster names no `spark.checkpoint.dir`,
    a private scratch folder is taken, as a local run needs one.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a scratch one if a local session has none.

    On a cluster the folder must be one that all executors share, so it has to be named."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="bosun-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def prepare_session(spark: SparkSession) -> None:
    """Set what results depend on (instants are read in UTC, and JSON objects may repeat a key) and how large generated methods get."""
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys", "spark.sql.codegen.hugeMethodLimit"):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint folder for one job run."""
    import uuid
    root = ensure_checkpoint_dir(spark)
    path = os.path.join(root, "bosun", f"{name}-{uuid.uuid4().hex[:12]}")
    return path
