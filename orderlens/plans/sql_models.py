"""Jobs of the SQL-model family: staging, dimensions, enrichment and marts over
the order-line table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import lines, marts
from orderlens.plans.ingest import raw_table_load
from orderlens.sources import tables


def _staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines.staged_lines(tables.order_lines(spark, base_dir))


def _enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.int_sales_enriched(_staged(spark, base_dir))


def stg_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged order lines: complete rows, cents, shipping lag and row hash."""
    return _staged(spark, base_dir)


def stg_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension of the staged lines."""
    return marts.stg_products(_staged(spark, base_dir))


def stg_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension of the staged lines."""
    return marts.stg_customers(_staged(spark, base_dir))


def stg_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ship-to geography dimension of the staged lines."""
    return marts.stg_geography(_staged(spark, base_dir))


def int_sales_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged lines with revenue, cost, rounded margin, unit price, periods and tier."""
    return _enriched(spark, base_dir).select(*marts.INT_SALES_ENRICHED_COLUMNS)


def int_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly KPIs of staged lines with prior-month revenue and growth."""
    return marts.int_monthly_summary(_enriched(spark, base_dir))


def mart_exec_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline KPIs over all staged lines."""
    return marts.mart_exec_kpis(_enriched(spark, base_dir))


def mart_regional_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region-by-year performance with rank within year and year-over-year growth."""
    return marts.mart_regional_performance(_enriched(spark, base_dir))


def mart_product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product performance ranked within category."""
    return marts.mart_product_performance(_enriched(spark, base_dir))


def mart_segment_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment-by-year performance with order value and customers."""
    return marts.mart_segment_analysis(_enriched(spark, base_dir))


def mart_state_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """State performance ranked over all states."""
    return marts.mart_state_performance(_enriched(spark, base_dir))


def top_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best states by revenue from the state mart."""
    return marts.top_states(marts.mart_state_performance(_enriched(spark, base_dir)))


def row_hash_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged lines sharing the staging row hash."""
    return marts.row_hash_duplicates(_staged(spark, base_dir))


def dimension_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product and customer ids with more than one descriptive tuple."""
    return marts.dimension_key_conflicts(_staged(spark, base_dir))


# ---------------------------------------------------------------- published views



VIEW_NAMES = [
    "stg_orders", "stg_products", "stg_customers", "stg_geography",
    "int_sales_enriched", "int_monthly_summary",
    "mart_exec_kpis", "mart_regional_performance", "mart_product_performance",
    "mart_segment_analysis", "mart_state_performance",
]

# An example of the ad hoc questions the marts answer: each year's leading region.
DEFAULT_MART_QUESTION = """
SELECT order_year, region, total_revenue, margin_pct, yoy_growth
FROM mart_regional_performance
WHERE revenue_rank = 1
ORDER BY order_year
LIMIT 10
"""


def publish_views(raw: DataFrame) -> dict[str, DataFrame]:
    """Register the staging, intermediate and mart layers over a raw order-line table
    as temporary views, so they answer ``spark.sql`` queries by name."""
    stg = lines.staged_lines(raw)
    enriched = marts.int_sales_enriched(stg)
    frames = {
        "stg_orders": stg,
        "stg_products": marts.stg_products(stg),
        "stg_customers": marts.stg_customers(stg),
        "stg_geography": marts.stg_geography(stg),
        "int_sales_enriched": enriched,
        "int_monthly_summary": marts.int_monthly_summary(enriched),
        "mart_exec_kpis": marts.mart_exec_kpis(enriched),
        "mart_regional_performance": marts.mart_regional_performance(enriched),
        "mart_product_performance": marts.mart_product_performance(enriched),
        "mart_segment_analysis": marts.mart_segment_analysis(enriched),
        "mart_state_performance": marts.mart_state_performance(enriched),
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return frames


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """(view_name, row_count) for each published view, in one job."""
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("view_name"), "row_count")
              for n in names]
    return reduce(DataFrame.unionByName, counts)


def sql_models_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the export files into a raw table, publish the eleven views over it and
    report each view's row count."""
    publish_views(raw_table_load(spark, base_dir))
    return view_row_counts(spark, VIEW_NAMES)


def run_mart_query(spark: SparkSession, raw: DataFrame, question: str) -> DataFrame:
    """Publish the views over ``raw`` and answer one SQL question over them."""
    publish_views(raw)
    return spark.sql(question)


def mart_adhoc_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer an ad hoc question (select, filter, limit) over the marts of the order lines."""
    return run_mart_query(spark, tables.order_lines(spark, base_dir), DEFAULT_MART_QUESTION)
