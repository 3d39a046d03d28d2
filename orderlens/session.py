"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "orderlens", master: str | None = None) -> SparkSession:
    """Create (or reuse) a session with settings suited to this workload.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time,
    and skew-join splitting protects joins on hot keys.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs write tables, streaming checkpoints and cut lineage there, so the folder
    must be visible to every executor.  When the setting is absent and the session
    runs in local mode, a fresh folder is created and registered; on a cluster a
    missing setting is an error rather than a silent fallback to a local disk.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    ctx_dir = sc.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="orderlens-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write a table to a fresh folder under the shared folder and read it back.

    What follows reads the stored rows instead of computing them again, and no later run
    replaces the files.
    """
    path = new_run_dir(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "rdd-checkpoints"))


def materialize(df):
    """Cut the lineage of a small, reused intermediate with a reliable checkpoint in
    the shared folder, so later branches read it instead of recomputing it and a lost
    executor cannot force a recomputation from the sources."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
