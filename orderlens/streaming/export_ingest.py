"""Streaming ingest of CSV export files as they arrive.

Each micro-batch holds whole files.  Its lines are parsed once and written under ``batch_id=<n>``,
replacing whatever an interrupted attempt of the same batch left behind.  Files with a repeated header
or a bad date are then found among the stored lines and recorded as rejects, which readers leave out.
The checkpoint records which files were committed, so a restart neither skips nor repeats a file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.schema import LINE_COLUMNS, LINE_SCHEMA
from orderlens.sources import csv_export
from orderlens.sources.tables import EXPORT_LINES
from orderlens.streaming.common import BATCH_BYTES, job_dir, path_exists, run_until_caught_up, table_stream

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.BinaryType()),
    ]
)


def write_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Parse one micro-batch of export lines, store the lines and record the rejected files."""
    lines, rejects = (os.path.join(out_dir, name, f"batch_id={batch_id}") for name in ("lines", "rejects"))
    csv_export.parsed_lines(batch, trim_text=True).write.mode("overwrite").parquet(lines)
    stored = batch.sparkSession.read.parquet(lines)
    csv_export.rejected_files(stored).write.mode("overwrite").parquet(rejects)


def start_ingest(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True, batch_bytes: int = BATCH_BYTES):
    """Start the ingest stream over ``source_dir``; returns the streaming query."""
    stream = table_stream(spark, source_dir, EXPORT_LINES, EXPORT_SCHEMA, batch_bytes)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: write_batch(df, bid, out_dir))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .queryName("export_stream_ingest")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """All lines ingested so far: file_name and the 21 line columns."""
    lines_dir = os.path.join(out_dir, "lines")
    if not path_exists(spark, lines_dir):
        return spark.createDataFrame([], _lines_schema())
    # Lines of one export file can come in several batches, so a file rejected in any of them is left out.
    lines = spark.read.parquet(lines_dir).select("file_name", *LINE_COLUMNS)
    return lines.join(rejected_files(spark, out_dir), "file_name", "left_anti")


def rejected_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every export file rejected so far, with the first offending line and reason."""
    return spark.read.parquet(os.path.join(out_dir, "rejects")).drop("batch_id")


def _lines_schema() -> T.StructType:
    return T.StructType([T.StructField("file_name", T.StringType())] + list(LINE_SCHEMA.fields))


def export_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest every export file available under ``base_dir`` and return all ingested lines."""
    out_dir = job_dir(spark, "export_stream_ingest", base_dir)
    run_until_caught_up(start_ingest(spark, base_dir, out_dir))
    return ingested_lines(spark, out_dir)
