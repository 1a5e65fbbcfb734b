"""Session settings the jobs are tuned for, and the shared work folder.

Jobs never pick a machine-local folder on their own: scratch output goes under the
folder the cluster names in ``spark.checkpoint.dir``, which must be on shared storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution (broadcast of small measured sides,
# skew-join splitting, partition coalescing), zone-free arithmetic in UTC, and the
# RocksDB state store so per-customer streaming state lives on local disk rather than
# the executor heap (it must be chosen before a stream's first start).
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "paylake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
                 **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # no SparkContext in a Spark Connect session
        return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; an error if none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (e.g. an object-store "
            "or HDFS folder) so that jobs can cut lineage and keep their state there"
        )
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register ``spark.checkpoint.dir`` with the context so ``DataFrame.checkpoint`` uses it."""
    path = checkpoint_dir(spark)
    if not _context_checkpoint_dir(spark):
        try:
            spark.sparkContext.setCheckpointDir(path)
        except Exception:  # Spark Connect: the server reads spark.checkpoint.dir itself
            pass
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "paylake-work", f"{label}-{uuid.uuid4().hex[:12]}")
