"""Jobs of the ETL and dashboard families over the order-line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import customers, enrich, forecast, insights, lines, products, quality, reports
from orderlens.sources import fact_store, tables, versions

FACT, SUMMARY = "fact_sales", "exec_summary"


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines.fact_lines(tables.order_lines(spark, base_dir))


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.order_lines(spark, base_dir)


def report_table(report: DataFrame, base_dir: str, name: str, order_by: list[str]) -> DataFrame:
    """Replace a stored report by a sorted table; returns its rows in that order."""
    order = [F.asc_nulls_last(c) for c in order_by]
    return versions.replace_table(report.orderBy(*order), versions.address_of(report.sparkSession, base_dir, name)).orderBy(*order)


# ---------------------------------------------------------------- ETL fact and checks


def fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched sales fact over all order lines, stored by order year; it replaces the one of an earlier run."""
    fact = enrich.fact_sales(_fact(spark, base_dir))
    address = versions.address_of(spark, base_dir, FACT)
    return versions.replace_table(fact_store.dealt_by_year(fact), address, partition_by=fact_store.FACT_PARTITION)


def clean_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw category and region spellings with their cleaned forms and line counts."""
    return enrich.clean_labels(_raw(spark, base_dir))


def high_value_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 75th percentile of line sales and how many lines exceed it."""
    return enrich.high_value_threshold(_raw(spark, base_dir))


def profit_tier_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-count of the unrounded and rounded profit-tier definitions."""
    return enrich.profit_tier_compare(_raw(spark, base_dir))


# ---------------------------------------------------------------- quality


def anomaly_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four rule flags and the anomaly mark of every raw line."""
    return quality.anomaly_flags(_raw(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of the raw columns that have any."""
    return quality.null_profile(_raw(spark, base_dir))


def duplicate_order_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows sharing an (order, product) pair with another row."""
    return quality.duplicate_rows(_raw(spark, base_dir))


def validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-row issues record of the validation step."""
    return quality.validation_summary(_raw(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data-quality report table."""
    return quality.quality_report(_raw(spark, base_dir))


def quality_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of the quality report."""
    return quality.quality_totals(_raw(spark, base_dir))


def flagged_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten anomalous lines by row id."""
    return quality.flagged_sample(_fact(spark, base_dir))


# ---------------------------------------------------------------- ETL reports


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly report with month-over-month growth."""
    return report_table(reports.monthly_trend(_fact(spark, base_dir)), base_dir, "monthly_trend", ["order_month"])


def regional_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region-by-year report with year-over-year growth."""
    return report_table(reports.regional_performance(_fact(spark, base_dir)), base_dir, "regional_performance", ["region", "year"])


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product report ranked within category."""
    return report_table(reports.product_performance(_fact(spark, base_dir)), base_dir, "product_performance", ["category", "sub_category", "product_name"])


def segment_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment-by-year report with order value and repeat-customer rate."""
    return report_table(reports.segment_performance(_fact(spark, base_dir)), base_dir, "segment_performance", ["segment", "year"])


def summary_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline totals of the executive summary."""
    return reports.summary_totals(_fact(spark, base_dir))


def summary_breakdowns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breakdowns of the executive summary."""
    return reports.summary_breakdowns(_fact(spark, base_dir))


def revenue_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top region, category, segment, state and product by revenue."""
    return reports.revenue_leaders(_fact(spark, base_dir))


def worst_margin_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category with the lowest mean line margin."""
    return reports.worst_margin_category(_fact(spark, base_dir))


def exec_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The executive summary document as one nested row."""
    return reports.exec_summary(_fact(spark, base_dir))


# ---------------------------------------------------------------- dashboard panels


def region_profit_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.region_profit_tier(_fact(spark, base_dir))


def revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.revenue_by_region(_fact(spark, base_dir))


def monthly_margin_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.monthly_margin_trend(_fact(spark, base_dir))


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.category_share(_fact(spark, base_dir))


def revenue_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.revenue_by_segment(_fact(spark, base_dir))


def subcategory_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.subcategory_performance(_fact(spark, base_dir))


def category_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.category_rollup(_fact(spark, base_dir))


def top_subcategories(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.top_subcategories(_fact(spark, base_dir))


def bottom_subcategories(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.bottom_subcategories(_fact(spark, base_dir))


def revenue_by_region_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.revenue_by_region_year(_fact(spark, base_dir))


def yoy_growth_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.yoy_growth_matrix(_fact(spark, base_dir))


def ship_mode_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.ship_mode_summary(_fact(spark, base_dir))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.top_customers(_fact(spark, base_dir))


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.order_totals(_fact(spark, base_dir))


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.filter_options(_fact(spark, base_dir))


def discount_margin_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.discount_margin_fit(_fact(spark, base_dir))


def discount_margin_fit_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.discount_margin_fit_by_category(_fact(spark, base_dir))


def discount_margin_line(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.discount_margin_line(_fact(spark, base_dir))


def discount_margin_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.discount_margin_sample(_fact(spark, base_dir))


def discount_margin_fit_sampled(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.discount_margin_fit_sampled(_fact(spark, base_dir))


# ---------------------------------------------------------------- approximate aggregates


def revenue_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and mean margin per state with its code."""
    return insights.revenue_by_state(_fact(spark, base_dir), tables.state_codes(spark, base_dir))


def state_code_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes and line counts of every state spelling."""
    return insights.state_code_lookup(_raw(spark, base_dir), tables.state_codes(spark, base_dir))


def category_margin_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly ratio margin of every category."""
    return insights.category_margin_trend(_fact(spark, base_dir))


def discount_loss_makers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit of every sub-category up to 20% discount and beyond."""
    return insights.discount_loss_makers(_fact(spark, base_dir))


def revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next quarter's revenue per region and category, tested on the last one."""
    return forecast.revenue_forecast(_fact(spark, base_dir))


def sales_p75_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    from orderlens.operators import approx

    return approx.sales_p75_approx(_raw(spark, base_dir))


def monthly_customers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    from orderlens.operators import approx

    return approx.monthly_customers_approx(_raw(spark, base_dir))


def top_products_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    from orderlens.operators import approx

    return approx.top_products_approx(_raw(spark, base_dir))


# ---------------------------------------------------------------- stored fact


RELOAD_COLUMNS = [
    "row_id", "order_id", "order_date", "sales", "profit", "margin_pct",
    "order_year", "order_month", "is_anomaly", "profit_tier",
]


def stored_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """All columns of the fact that :func:`fact_sales` stored for these order lines.

    Raises ``FileNotFoundError`` when none is stored.
    """
    return fact_store.read_fact(spark, versions.current(spark, versions.address_of(spark, base_dir, FACT)), enrich.FACT_COLUMNS)


def store_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the executive summary of the stored fact as a JSON document; returns what the document holds."""
    version = versions.new_version(spark, versions.address_of(spark, base_dir, SUMMARY))
    fact_store.write_summary(reports.exec_summary(stored_fact(spark, base_dir)), version)
    versions.publish(spark, version)
    return fact_store.read_summary(spark, version)


def stored_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document that :func:`store_summary` wrote; raises ``FileNotFoundError`` when there is none."""
    return fact_store.read_summary(spark, versions.current(spark, versions.address_of(spark, base_dir, SUMMARY)))


def fact_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read back the stored fact and summary, as the dashboard does when it starts.

    Raises ``FileNotFoundError`` unless :func:`fact_sales` and :func:`store_summary` ran before.
    """
    stored_summary(spark, base_dir)
    return stored_fact(spark, base_dir).select(*RELOAD_COLUMNS)


# ---------------------------------------------------------------- products and customers


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products that orders contain together, with their lift."""
    return products.bought_together(_fact(spark, base_dir))


def revenue_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why each category's revenue changed against the year before."""
    return products.revenue_bridge(_fact(spark, base_dir))


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each quarter's new customers order again later."""
    return customers.customer_retention(_fact(spark, base_dir))


def customer_reorder_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's chance of ordering again soon, with a backtest."""
    return customers.customer_reorder_odds(_fact(spark, base_dir))
