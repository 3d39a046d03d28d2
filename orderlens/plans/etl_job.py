"""The whole batch ETL job: extract, validate, transform, load.

Export files are parsed and bad files rejected; the accepted lines are validated
(issues record), enriched into the sales fact, and the fact is written once,
partitioned by order year.  The four reports and the summary read the written
fact, so they never recompute the parse, and a lost executor only redoes the
stage it was running.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import session
from orderlens.operators import changes, enrich, lines, quality, reports
from orderlens.plans.ingest import extract
from orderlens.schema import LINE_COLUMNS
from orderlens.sources import fact_store, tables, versions

# Reports written by the job: name -> (builder, sort columns, bounded by calendar/dimensions).
REPORTS = {
    "monthly_trend": (reports.monthly_trend, ["order_month"], True),
    "regional_performance": (reports.regional_performance, ["region", "year"], True),
    "product_performance": (reports.product_performance, ["category", "sub_category", "product_name"], False),
    "segment_performance": (reports.segment_performance, ["segment", "year"], True),
}


@dataclass
class EtlResult:
    fact: DataFrame
    issues: DataFrame
    rejected: DataFrame
    paths: dict[str, str] = field(default_factory=dict)


def run_sales_etl(spark: SparkSession, export: DataFrame, address: str) -> EtlResult:
    """Run the batch job over export lines and replace all outputs at ``address`` at once.

    Returns the stored fact, the validation issues record, the rejected files and where each output is.
    """
    version = versions.new_version(spark, address)
    paths = {name: os.path.join(version, name) for name in ["fact_sales", "rejected_files", "exec_summary", *REPORTS]}

    accepted, rejected = extract(export)
    rejected.write.parquet(paths["rejected_files"])
    accepted = accepted.select("file_name", *LINE_COLUMNS)
    issues = quality.validation_summary(accepted)

    fact = _fact_with_file(accepted)
    fact_store.write_fact(fact, paths["fact_sales"])
    stored = fact_store.read_fact(spark, paths["fact_sales"], enrich.FACT_COLUMNS + ["file_name"])

    write_reports(stored, paths)
    fact_store.write_summary(reports.exec_summary(stored), paths["exec_summary"])
    versions.publish(spark, version)
    issues = spark.createDataFrame(issues.collect(), issues.schema)
    return EtlResult(fact=stored, issues=issues, rejected=rejected, paths=paths)


def write_reports(fact: DataFrame, paths: dict[str, str]) -> None:
    for name, (build, order_by, bounded) in REPORTS.items():
        fact_store.write_report(build(fact), paths[name], order_by, single_file=bounded)


def _fact_with_file(lines: DataFrame) -> DataFrame:
    """The sales fact, keeping each line's source file as a trailing column."""
    fact = enrich.fact_sales(lines)
    return fact.select(*enrich.FACT_COLUMNS, "file_name")


def sales_etl_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole ETL job, replacing the outputs of an earlier run, and return the stored fact rows."""
    result = run_sales_etl(spark, tables.export_lines(spark, base_dir), versions.address_of(spark, base_dir, "sales_etl"))
    return result.fact.select("row_id", "order_id", "file_name", "is_anomaly", "order_month", "margin_pct")


def refresh_fact(spark: SparkSession, order_lines: DataFrame, export: DataFrame, feed: DataFrame, address: str) -> DataFrame:
    """Bring the stored fact up to date with new export files and corrections.

    The lines of accepted files are added and the latest change of each row replaces or removes
    its lines.  The result depends on the inputs alone, so a second run adds nothing twice.  The
    fact (by order year), the four reports, the summary and the rejected files at ``address`` are replaced
    at once; returns the fact, whose ``source`` says where a line's values come from.
    """
    accepted, rejected = extract(export)
    latest = changes.latest_changes(feed)
    known = order_lines.select(*LINE_COLUMNS, F.lit("stored").alias("source"))
    known = known.unionByName(accepted.select(*LINE_COLUMNS, F.lit("file").alias("source")))
    entering = latest.where(F.col("op") == changes.UPSERT).select(*LINE_COLUMNS, F.lit("change").alias("source"))
    current = known.join(latest.select("row_id"), "row_id", "left_anti").unionByName(entering)
    cleaned = session.stored(lines.fact_lines(current.select(*LINE_COLUMNS, "source")), "refreshed_lines")
    version = versions.new_version(spark, address)
    paths = {name: os.path.join(version, name) for name in ["fact_sales", "rejected_files", "summary", *REPORTS]}
    rejected.write.parquet(paths["rejected_files"])
    fact_store.write_fact(enrich.fact_sales(cleaned), paths["fact_sales"])
    fact = fact_store.read_fact(spark, paths["fact_sales"], [*enrich.FACT_COLUMNS, "source"])
    write_reports(fact, paths)
    fact_store.write_summary(reports.summary_totals(fact), paths["summary"])
    versions.publish(spark, version)
    return fact


def nightly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the fact of the order lines with the export files and the change feed beside them."""
    tables_of = (tables.order_lines, tables.export_lines, tables.line_changes)
    fact = refresh_fact(spark, *(read(spark, base_dir) for read in tables_of), versions.address_of(spark, base_dir, "nightly_refresh"))
    return fact.select("row_id", "order_id", "source", "order_month", "sales", "profit", "margin_pct", "is_anomaly", "is_high_value_order", "profit_tier")
