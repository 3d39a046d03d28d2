"""Reading the input tables by name from a base folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
LINE_CHANGES = "line_changes"
EXPORT_LINES = "export_lines"
STATE_CODES = "state_codes"
FILTER_SETS = "filter_sets"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_LINES)


def line_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LINE_CHANGES)


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EXPORT_LINES)


def state_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STATE_CODES)


def filter_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FILTER_SETS)
