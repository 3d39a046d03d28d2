"""Jobs of the dashboard family that depend on saved views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import lines, slicing
from orderlens.sources import tables

DEFAULT_FILTER_ID = 1


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines.fact_lines(tables.order_lines(spark, base_dir))


def slice_filter(spark: SparkSession, base_dir: str, filter_id: int = DEFAULT_FILTER_ID) -> DataFrame:
    """The lines of one saved view."""
    return slicing.slice_filter(_fact(spark, base_dir), tables.filter_sets(spark, base_dir), filter_id)


def slice_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line, customer and month counts of every saved view."""
    return slicing.slice_overview(_fact(spark, base_dir), tables.filter_sets(spark, base_dir))


def kpi_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five KPIs of every saved view against the same view a year earlier."""
    return slicing.kpi_deltas(_fact(spark, base_dir), tables.filter_sets(spark, base_dir))


def slice_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly trend within every saved view."""
    return slicing.slice_monthly_trend(_fact(spark, base_dir), tables.filter_sets(spark, base_dir))


def slice_region_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional revenue, mean margin and tier within every saved view."""
    return slicing.slice_region_revenue(_fact(spark, base_dir), tables.filter_sets(spark, base_dir))


def slice_top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best customers within every saved view."""
    return slicing.slice_top_customers(_fact(spark, base_dir), tables.filter_sets(spark, base_dir))


def dashboard_slice_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dashboard panel for every saved view, as one long table."""
    from orderlens.operators import panels

    raw = tables.order_lines(spark, base_dir)
    return panels.dashboard_slice_panels(lines.fact_lines(raw), tables.filter_sets(spark, base_dir), raw, tables.state_codes(spark, base_dir))
