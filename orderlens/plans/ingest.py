"""Jobs that ingest raw CSV export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.schema import LINE_COLUMNS
from orderlens.session import stored
from orderlens.sources import csv_export, tables, versions

RAW_TABLE = "raw_order_lines"


def csv_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, stripped order lines of every accepted export file; the rejected files are stored with their reason."""
    return extract(tables.export_lines(spark, base_dir))[0].select(*LINE_COLUMNS)


def extract(export: DataFrame, trim_text: bool = True) -> tuple[DataFrame, DataFrame]:
    """Parse export lines once; returns the accepted lines and the rejected files, both stored."""
    parsed = stored(csv_export.parsed_lines(export, trim_text), "parsed_export")
    rejected = stored(csv_export.rejected_files(parsed), "rejected_files")
    return csv_export.accepted_lines(parsed, rejected), rejected


def export_file_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export files that must be rejected, with the first offending line and reason."""
    return csv_export.rejected_files(csv_export.parsed_lines(tables.export_lines(spark, base_dir)))


def raw_table(export: DataFrame, address: str) -> DataFrame:
    """Replace the typed raw table at ``address`` by the lines of the accepted files, text untouched."""
    return versions.replace_table(extract(export, trim_text=False)[0].select(*LINE_COLUMNS), address)


def raw_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the export files into the raw order-line table, replacing what an earlier run loaded."""
    return raw_table(tables.export_lines(spark, base_dir), versions.address_of(spark, base_dir, RAW_TABLE))
