"""Session settings and shared storage locations.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that setting must
point at shared storage; only a local session without it gets a fresh
private folder, so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tickwise", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone is UTC so that instants print the same everywhere;
    New York wall clocks are always derived explicitly.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  A local session without the
    setting gets a new private folder; any other session must set it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tickwise-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "runs", f"{purpose}-{uuid.uuid4().hex[:12]}")


def table_location(spark: SparkSession, name: str, run: str | None = None) -> str:
    """Where a job writes its output table.

    Without ``run`` each call gets a fresh location, so a job never
    overwrites a table that an earlier, still-referenced DataFrame reads.
    """
    return os.path.join(run or run_folder(spark, name), "tables", name)
