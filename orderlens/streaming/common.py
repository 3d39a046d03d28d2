"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import shared_dir
from orderlens.sources.tables import table_path

#: Input of one batch.  Files are taken until they reach this size, at least one; it should fill the
#: cluster once or a few times, as each batch waits for its slowest task.
BATCH_BYTES = 64 << 30


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Folder of one streaming job over one source folder, under the shared folder.

    The same source always maps to the same folder, so a rerun resumes from the
    checkpoint instead of starting over.
    """
    address = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    key = hashlib.sha1(address.encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), f"{job}-{key}")


def table_stream(spark: SparkSession, source_dir: str, name: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of one table as they appear in ``source_dir``.

    The table is a file, a folder of part files, or several deliveries whose names begin
    with the table's, such as ``line_changes.parquet-2``.
    """
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return stream.parquet(table_path(source_dir, name) + "*")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def run_until_caught_up(query) -> None:
    """Block until an ``availableNow`` query has processed everything available."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
