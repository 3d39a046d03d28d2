"""Streaming jobs over the order-line change feed.

``change_stream_upsert`` keeps a table of order lines up to date.  Each micro-batch stores its
winning changes under its number; readers take a complete copy of the table and, for each row,
the latest of the changes stored since.  So late and redelivered messages never replace newer
data, a stop at any moment loses nothing, and the work of a batch follows its size.  Every ten batches
their changes are merged into one set, every hundred batches ten such sets, and so on, so that readers
open few sets.  The table itself is copied anew only once the changes are a fair share of it.

``change_hourly_counts`` counts changes per event-time hour and operation with a
two-hour watermark; redelivered messages are dropped within the watermark and the
state of closed windows is released.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.changes import UPSERT, base_lines, latest_changes
from orderlens.schema import LINE_COLUMNS, LINE_SCHEMA
from orderlens.sources import tables
from orderlens.streaming.common import BATCH_BYTES, job_dir, run_until_caught_up, table_stream

# Sets of changes that are merged into one.
MERGED_SETS = 10
# Size of the stored changes against the table's at which a new copy of the table takes them in.
FOLD_SHARE = 0.25
LATENESS = "2 hours"
WINDOW = "1 hour"
# State partitions of the hourly count; its state is bounded by the watermark
# (a few hours of windows), so it needs far fewer partitions than a batch shuffle.
# The number is fixed by the first run of a checkpoint.
STATE_PARTITIONS = 32

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [f for f in LINE_SCHEMA.fields if f.name != "row_id"]
)

_LINE_VALUES = [c for c in LINE_COLUMNS if c != "row_id"]


def _files(spark: SparkSession, path: str):
    """A path as Hadoop has it, and the file system that holds it."""
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return own, own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete(spark: SparkSession, folder: str) -> dict[tuple[int, int], str]:
    """The completely written parts of a folder by the first and last batch in their names."""
    pattern, files = _files(spark, os.path.join(folder, "*=*", "_SUCCESS"))
    parts = [str(f.getPath().getParent()) for f in files.globStatus(pattern) or []]
    spans = [part.rpartition("=")[2].split("..") for part in parts]
    return {(int(span[0]), int(span[-1])): part for span, part in zip(spans, parts, strict=True)}


def newest_copy(spark: SparkSession, out_dir: str) -> tuple[int, str]:
    """The last batch in the newest copy of the table, and the copy's folder."""
    (_, through), path = max(complete(spark, os.path.join(out_dir, "copies")).items())
    return through, path


def changes_after(spark: SparkSession, out_dir: str, batch_id: int) -> dict[tuple[int, int], str]:
    """The fewest stored sets that hold every change after a batch; some may hold earlier ones too."""
    found = complete(spark, os.path.join(out_dir, "changes"))
    chosen: dict[tuple[int, int], str] = {}
    reached = float("inf")
    for first, last in sorted(found, key=lambda span: (-span[1], span[0])):
        if batch_id < last < reached:
            chosen[first, last] = found[first, last]
            reached = first
    return chosen


def latest_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The winning change of every row so far, lines never changed included."""
    through, path = newest_copy(spark, out_dir)
    known = spark.read.parquet(path)
    later = changes_after(spark, out_dir, through)
    return latest_changes(known.unionByName(spark.read.parquet(*later.values()))) if later else known


def init_target(spark: SparkSession, base: DataFrame, out_dir: str) -> None:
    """Write the starting copy (one row per row_id, older than any change) unless it exists."""
    if not complete(spark, os.path.join(out_dir, "copies")):
        start = base_lines(base).select(
            "row_id",
            F.lit(UPSERT).alias("op"),
            F.lit(None).cast("timestamp_ntz").alias("changed_at"),
            F.lit(None).cast("bigint").alias("change_id"),
            *_LINE_VALUES,
        )
        start.write.mode("overwrite").parquet(os.path.join(out_dir, "copies", "through=-1"))


def apply_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store the winning changes of one micro-batch under its number, then merge or fold what is due.

    Nothing that readers use is overwritten: a set or copy counts once it is complete and then stays
    as it is, and a batch that is repeated after a stop holds the same changes.
    """
    spark = batch.sparkSession
    stored = os.path.join(out_dir, "changes")
    if (batch_id, batch_id) not in complete(spark, stored):
        latest_changes(batch).write.mode("overwrite").parquet(os.path.join(stored, f"batch={batch_id}"))
    merge_sets(spark, batch_id, out_dir)
    fold_changes(spark, batch_id, out_dir)


def merge_sets(spark: SparkSession, batch_id: int, out_dir: str) -> None:
    """Merge the changes of the last 10, 100, 1000 ... batches when ``batch_id`` completes as many."""
    batches = 1
    while (batch_id + 1) % (batches * MERGED_SETS) == 0:
        batches *= MERGED_SETS
    before = max(batch_id - batches, newest_copy(spark, out_dir)[0])
    sets = changes_after(spark, out_dir, before)
    if batches > 1 and len(sets) > 1:
        first = min(first for first, _ in sets)
        merged = os.path.join(out_dir, "changes", f"batches={first}..{batch_id}")
        latest_changes(spark.read.parquet(*sets.values())).write.mode("overwrite").parquet(merged)


def fold_changes(spark: SparkSession, batch_id: int, out_dir: str) -> None:
    """Write a new copy of the table once the changes since the last one are a fair share of its size."""
    through, path = newest_copy(spark, out_dir)

    def size(folder: str) -> int:
        own, files = _files(spark, folder)
        return files.getContentSummary(own).getLength()

    if sum(map(size, changes_after(spark, out_dir, through).values())) > FOLD_SHARE * size(path):
        latest_versions(spark, out_dir).write.mode("overwrite").parquet(os.path.join(out_dir, "copies", f"through={batch_id}"))


def start_upsert(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True, batch_bytes: int = BATCH_BYTES):
    """Start applying the change feed under ``source_dir`` to the lines kept in ``out_dir``."""
    init_target(spark, tables.order_lines(spark, source_dir), out_dir)
    stream = table_stream(spark, source_dir, tables.LINE_CHANGES, CHANGE_SCHEMA, batch_bytes)
    writer = (
        stream.writeStream.foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, out_dir))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .queryName("change_stream_upsert")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines as of the last complete batch; deleted ones are left out."""
    return latest_versions(spark, out_dir).where(F.col("op") == UPSERT).select(*LINE_COLUMNS)


def change_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every change available under ``base_dir`` and return the lines."""
    out_dir = job_dir(spark, "change_stream_upsert", base_dir)
    run_until_caught_up(start_upsert(spark, base_dir, out_dir))
    return current_lines(spark, out_dir)


# ---------------------------------------------------------------- hourly counts


_EPOCH_NTZ = "1970-01-01 00:00:00"


def _ntz_to_instant(col: str):
    """Wall-clock time without zone -> the instant with the same UTC wall clock, so
    event-time windows align with the recorded hours in any session time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), F.col(col))
    return F.timestamp_micros(micros)


def _instant_to_ntz(col):
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def hourly_counts_stream(changes: DataFrame) -> DataFrame:
    """Event-time hourly counts per operation of a change stream, late data bounded."""
    return (
        changes.withColumn("event_time", _ntz_to_instant("changed_at"))
        .withWatermark("event_time", LATENESS)
        .dropDuplicatesWithinWatermark(["change_id"])
        .groupBy(F.window("event_time", WINDOW).alias("w"), "op")
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(_instant_to_ntz(F.col("w.start")).alias("window_start"), "op", "changes")
    )


def start_hourly_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    available_now: bool = True,
    state_partitions: int = STATE_PARTITIONS,
    batch_bytes: int = BATCH_BYTES,
):
    """Start the hourly count stream; each batch's updated windows land under its batch id."""
    counts = hourly_counts_stream(table_stream(spark, source_dir, tables.LINE_CHANGES, CHANGE_SCHEMA, batch_bytes))

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(out_dir, "updates", f"batch_id={batch_id}"))

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .queryName("change_hourly_counts")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every (window_start, op) across all written batches."""
    updates = spark.read.parquet(os.path.join(out_dir, "updates"))
    return (
        updates.groupBy("window_start", "op")
        .agg(F.max_by("changes", "batch_id").alias("changes"))
        .select("window_start", "op", F.col("changes").cast("bigint"))
    )


def change_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count every change available under ``base_dir`` per event-time hour and operation."""
    out_dir = job_dir(spark, "change_hourly_counts", base_dir)
    run_until_caught_up(start_hourly_counts(spark, base_dir, out_dir))
    return hourly_counts(spark, out_dir)
