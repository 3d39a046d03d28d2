"""Exports of the SQL models for readers without Spark: CSV files in the order in which each model is read."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators import lines, marts
from orderlens.session import materialize
from orderlens.sources import tables, versions

#: Exported models and the columns that each is sorted by, ascending and nulls last.
EXPORTS = {
    "int_monthly_summary": (marts.int_monthly_summary, ["order_month"]),
    "mart_exec_kpis": (marts.mart_exec_kpis, []),
    "mart_regional_performance": (marts.mart_regional_performance, ["order_year", "revenue_rank"]),
    "mart_product_performance": (marts.mart_product_performance, ["category", "revenue_rank_in_category"]),
    "mart_segment_analysis": (marts.mart_segment_analysis, ["segment", "order_year"]),
    "mart_state_performance": (marts.mart_state_performance, ["revenue_rank"]),
}
#: Text is written as it is, with white space around it.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def with_position(ordered: DataFrame) -> DataFrame:
    """Number the rows of a stored, sorted table from 1, by counting the rows of the partitions before each."""
    # The id has the partition's number above the lower 33 bits, and the row's place in it there.
    numbered = ordered.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33))
    counts = numbered.groupBy(F.col("_part").alias("_own")).agg(F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy("_own").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_own", F.coalesce(earlier, F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1) + 1
    return numbered.join(starts, F.col("_part") == F.col("_own")).withColumn("position", position).drop("_row", "_part", "_own", "_before")


def export_marts(order_lines: DataFrame, address: str) -> DataFrame:
    """Replace the CSV files of all models at ``address`` at once, a folder each.

    The files of a folder, read by name, hold its rows in order.  Returns ``view_name``, ``position``
    and ``total_revenue`` of every row.
    """
    spark = order_lines.sparkSession
    enriched = marts.int_sales_enriched(lines.staged_lines(order_lines))
    version, exported = versions.new_version(spark, address), []
    for name, (build, order_by) in EXPORTS.items():
        ordered = materialize(build(enriched).orderBy(*(F.asc_nulls_last(c) for c in order_by)) if order_by else build(enriched))
        ordered.write.options(**CSV_OPTIONS).csv(os.path.join(version, name))
        exported.append(with_position(ordered).select(F.lit(name).alias("view_name"), "position", "total_revenue"))
    versions.publish(spark, version)
    return reduce(DataFrame.unionByName, exported)


def marts_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the monthly summary and the five marts of the order lines, replacing the files of an earlier run."""
    return export_marts(tables.order_lines(spark, base_dir), versions.address_of(spark, base_dir, "marts_csv"))
