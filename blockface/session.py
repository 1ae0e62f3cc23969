"""Session settings and shared storage locations for blockface jobs.

Jobs tune only runtime SQL settings that make the address-range join safe at
scale:

* adaptive execution on, so shuffle partitions are coalesced and skewed join
  partitions (one street may hold a large share of all tickets) are split;
* no broadcast from static size estimates; a join side is broadcast only when
  adaptive execution has measured its materialized size below the adaptive
  threshold, and otherwise the join stays a sort-merge join.

Jobs that write (report sinks, incremental tables, streams) take their output
locations as arguments.  ``work_dir`` derives a fresh location from the
cluster's shared ``spark.checkpoint.dir`` for callers that have none.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Largest materialized join side, in bytes, that adaptive execution may broadcast.
ADAPTIVE_BROADCAST_BYTES = 64 * 1024 * 1024

JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(ADAPTIVE_BROADCAST_BYTES),
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the blockface jobs are planned for."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "blockface", cores: str = "*") -> SparkSession:
    """A local session for development and tests, with the job settings."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return tune(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``.  When it is unset in a local
    session, as on a laptop or in tests, a new local folder is made and registered,
    so that ``DataFrame.checkpoint`` and the jobs' work folders have a home.  On a
    cluster the setting is required: executors do not share local folders.  Sessions
    without a local SparkContext (Spark Connect) use the configured folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this session")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir must name a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="blockface-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return _join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def _join(base: str, leaf: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + leaf
    return os.path.join(base, leaf)
