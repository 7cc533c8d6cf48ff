"""Spark session settings and shared-storage locations used by every job."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC timestamps, adaptive execution (partition
# coalescing and skew-join splitting at run time) and Arrow for pandas batches.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app: str = "tribo", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder so that
    tests and single-machine runs work; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tribo-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder itself (stable across sessions), for tables that outlive a run."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else shared_dir(spark)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the outputs of one run of a job, under the shared folder.

    Output roots can be redirected with ``tribo.output.dir``; each run gets its
    own sub-folder, so a run never overwrites what another run wrote.
    """
    root = spark.conf.get("tribo.output.dir", None) or f"{shared_dir(spark)}/tribo-output"
    path = f"{root.rstrip('/')}/{job}/run-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which a job keeps its checkpoint and outputs for one source, the same on every run."""
    return f"{shared_root(spark)}/tribo-jobs/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def stable(df):
    """Materialise ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one result feeds two branches that must see identical rows and
    partitions (a range partitioning is sampled, so two evaluations of it may
    split differently). The checkpoint is reliable storage, so a lost
    executor does not force recomputing the input.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df, job: str):
    """``df`` as a table written to a new shared folder and read back.

    Like ``stable``, but Spark then also knows its real size. That matters in
    loops, where estimates of estimates grow beyond all bounds.
    """
    path = run_dir(df.sparkSession, job)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Tables of up to so many rows are sent to every task for a join; the rest are joined by shuffling.
LOOKUP_ROWS = 100_000


def lookup(df):
    """``df``, stored and counted, as a side to join: broadcast if it is small enough, so that the other side need not move."""
    stored = stable(df)
    return F.broadcast(stored) if stored.count() <= LOOKUP_ROWS else stored
