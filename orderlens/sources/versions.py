"""Outputs that a rerun replaces while readers of the earlier one finish.

An output has a fixed address, a folder.  Each run writes into a new numbered folder there, its version, and
makes it the current one with an empty marker file once everything is written.  The marker appears
in one step, so readers find either the earlier output or the whole new one, and a run that
fails halfway changes nothing.  Versions are never changed or removed by these jobs.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import shared_dir

#: Folder beside the versions of an output, with an empty file for each complete one.
PUBLISHED = "published"


def address_of(spark: SparkSession, source: str, name: str) -> str:
    """Where the output ``name`` of jobs over the folder ``source`` is kept in the shared folder."""
    source = source.rstrip("/")
    digest = hashlib.sha256(source.encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "outputs", f"{os.path.basename(source)}-{digest}", name)


def _hadoop(spark: SparkSession, path: str):
    """A path as Hadoop has it, and the file system that holds it."""
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return own, own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, address: str) -> list[str]:
    """Folders of all complete versions, the current one last."""
    path, files = _hadoop(spark, os.path.join(address, PUBLISHED))
    names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
    return [os.path.join(address, name) for name in sorted(names)]


def current(spark: SparkSession, address: str) -> str:
    """Folder of the current version; raises ``FileNotFoundError`` when none is complete."""
    found = versions(spark, address)
    if not found:
        raise FileNotFoundError(f"nothing is stored at {address}; run the job that writes it first")
    return found[-1]


def new_version(spark: SparkSession, address: str) -> str:
    """A folder to write the next version to; :func:`publish` makes it the current one."""
    found = versions(spark, address)
    number = int(os.path.basename(found[-1]).split("-")[0]) + 1 if found else 1
    # Two runs at a time may take the same number, but never the same folder.
    return os.path.join(address, f"{number:08d}-{uuid.uuid4().hex[:12]}")


def publish(spark: SparkSession, version: str) -> None:
    """Make a completely written version the current one."""
    address, name = os.path.split(version)
    path, files = _hadoop(spark, os.path.join(address, PUBLISHED, name))
    files.create(path, False).close()


def replace_table(df: DataFrame, address: str, partition_by: str | None = None) -> DataFrame:
    """Store a table as the next version at ``address`` and return the stored rows."""
    spark = df.sparkSession
    version = new_version(spark, address)
    (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(version)
    publish(spark, version)
    return spark.read.schema(df.schema).parquet(version).select(*df.columns)
