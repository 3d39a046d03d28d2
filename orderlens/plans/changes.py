"""Jobs over the order-line change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import changes, history
from orderlens.sources import tables, versions


def order_lines_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the change feed into the order lines; the merged table replaces that of an earlier run."""
    merged = changes.merge_changes(tables.order_lines(spark, base_dir), tables.line_changes(spark, base_dir))
    return versions.replace_table(merged, versions.address_of(spark, base_dir, "merged_order_lines"))


def monthly_trend_after_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue, orders and lines after the change feed is merged."""
    merged = changes.merge_changes(tables.order_lines(spark, base_dir), tables.line_changes(spark, base_dir))
    return changes.monthly_after_changes(merged)


def late_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery delay and supersession of every change."""
    return changes.late_change_audit(tables.line_changes(spark, base_dir))


def line_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every version of the order lines and return them; :func:`add_to_history` brings in later changes."""
    states = history.whole_history(tables.order_lines(spark, base_dir), tables.line_changes(spark, base_dir))
    return history.line_history(versions.replace_table(states, versions.address_of(spark, base_dir, "line_history")))


def add_to_history(spark: SparkSession, feed: DataFrame, address: str) -> DataFrame:
    """Bring a later batch of changes into the history stored at ``address`` and return all versions."""
    known = spark.read.parquet(versions.current(spark, address))
    return history.line_history(versions.replace_table(history.add_changes(known, feed), address))


def revenue_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's revenue before and after every day of corrections."""
    return history.revenue_restatements(tables.order_lines(spark, base_dir), tables.line_changes(spark, base_dir))
