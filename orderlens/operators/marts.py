"""SQL-model products over staged lines: dimensions, enrichment, monthly summary, marts.

Money stays decimal (cents) through the sums; ratios are computed on doubles and
rounded to two places, halves away from zero.  Windows always run on aggregated
rows (months, regions, products, states), never on the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import (
    exact_mean,
    exact_ratio,
    order_quarter,
    sql_profit_tier,
)
from orderlens.operators.lines import STAGED_LINES_SQL, duck_round
from orderlens.operators.ranking import with_rank

MONEY = "decimal(18,2)"


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast(MONEY)


def _ratio_margin(profit: F.Column | str, revenue: F.Column | str) -> F.Column:
    return exact_ratio(profit, revenue, 2, scale=100)


# ---------------------------------------------------------------- dimensions


def stg_products(stg: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name, category, sub_category) tuples; null is a value."""
    return stg.select("product_id", "product_name", "category", "sub_category").distinct()


def stg_customers(stg: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_name, segment) tuples; null is a value."""
    return stg.select("customer_id", "customer_name", "segment").distinct()


def stg_geography(stg: DataFrame) -> DataFrame:
    """Distinct (city, state, region, country, postal_code) tuples; null is a value."""
    return stg.select("city", "state", "region", "country", "postal_code").distinct()


STG_PRODUCTS_SQL = f"SELECT DISTINCT product_id, product_name, category, sub_category FROM ({STAGED_LINES_SQL})"
STG_CUSTOMERS_SQL = f"SELECT DISTINCT customer_id, customer_name, segment FROM ({STAGED_LINES_SQL})"
STG_GEOGRAPHY_SQL = f"SELECT DISTINCT city, state, region, country, postal_code FROM ({STAGED_LINES_SQL})"


# ---------------------------------------------------------------- enrichment


def int_sales_enriched(stg: DataFrame) -> DataFrame:
    """Staged lines with revenue, cost, rounded margin and unit price, calendar periods
    and the rounded-margin profit tier."""
    margin = exact_ratio("profit", "sales", 2, scale=100)
    price = exact_ratio("sales", "quantity", 2)
    return stg.select(
        "*",
        F.col("sales").alias("revenue"),
        (F.col("sales") - F.col("profit")).cast(MONEY).alias("cost"),
        margin.alias("margin_pct"),
        price.alias("unit_price"),
        F.trunc("order_date", "month").alias("order_month"),
        order_quarter().alias("order_quarter"),
        F.year("order_date").alias("order_year"),
    ).withColumn("profit_tier", sql_profit_tier("margin_pct", "profit"))


INT_SALES_ENRICHED_COLUMNS = [
    "row_id", "order_id", "revenue", "cost", "margin_pct", "unit_price",
    "order_month", "order_quarter", "order_year", "profit_tier",
]

INT_SALES_ENRICHED_SQL = f"""
WITH s AS ({STAGED_LINES_SQL}),
e AS (
  SELECT *, {duck_round('profit::DOUBLE / nullif(sales::DOUBLE, 0) * 100', 2)} AS margin_pct
  FROM s
)
SELECT row_id, order_id, sales AS revenue, CAST(sales - profit AS DECIMAL(18,2)) AS cost, margin_pct,
       {duck_round('sales::DOUBLE / nullif(quantity, 0)::DOUBLE', 2)} AS unit_price,
       CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       'Q' || quarter(order_date) || ' ' || year(order_date) AS order_quarter,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CASE WHEN profit < 0 THEN 'Loss' WHEN margin_pct < 10 THEN 'Low'
            WHEN margin_pct >= 10 AND margin_pct <= 20 THEN 'Medium' ELSE 'High' END AS profit_tier
FROM e
"""


# ---------------------------------------------------------------- monthly summary


def int_monthly_summary(enriched: DataFrame) -> DataFrame:
    """Monthly KPIs with the prior month's revenue and month-over-month growth.

    The lag runs over at most one row per calendar month, so its single window
    partition stays small however large the lines grow.
    """
    monthly = enriched.groupBy("order_month").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        _money_sum("revenue").alias("total_revenue"),
        _money_sum("profit").alias("total_profit"),
        F.sum("quantity").cast("bigint").alias("total_units"),
    )
    w = Window.orderBy(F.asc_nulls_last("order_month"))
    prior = F.lag("total_revenue").over(w)
    return monthly.select(
        "order_month",
        "total_orders",
        "unique_customers",
        "total_revenue",
        "total_profit",
        _ratio_margin("total_profit", "total_revenue").alias("margin_pct"),
        "total_units",
        prior.alias("prior_month_revenue"),
    ).withColumn(
        "mom_growth_pct",
        exact_ratio(F.col("total_revenue") - F.col("prior_month_revenue"), "prior_month_revenue", 2, scale=100),
    )


INT_MONTHLY_SUMMARY_SQL = f"""
WITH s AS ({STAGED_LINES_SQL}),
m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
         CAST(sum(sales) AS DECIMAL(18,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(18,2)) AS total_profit,
         CAST(sum(quantity) AS BIGINT) AS total_units
  FROM s GROUP BY 1
),
l AS (SELECT *, lag(total_revenue) OVER (ORDER BY order_month ASC NULLS LAST) AS prior_month_revenue FROM m)
SELECT order_month, total_orders, unique_customers, total_revenue, total_profit,
       {duck_round('total_profit::DOUBLE / nullif(total_revenue::DOUBLE, 0) * 100', 2)} AS margin_pct,
       total_units, prior_month_revenue,
       {duck_round('(total_revenue::DOUBLE - prior_month_revenue::DOUBLE) / nullif(prior_month_revenue::DOUBLE, 0) * 100', 2)} AS mom_growth_pct
FROM l
"""


# ---------------------------------------------------------------- marts


def mart_exec_kpis(enriched: DataFrame) -> DataFrame:
    """One row of headline KPIs over all staged lines."""
    return enriched.agg(
        _money_sum("revenue").alias("total_revenue"),
        _money_sum("profit").alias("total_profit"),
        _ratio_margin(F.sum("profit"), F.sum("revenue")).alias("overall_margin_pct"),
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("total_customers"),
        F.min("order_date").alias("date_min"),
        F.max("order_date").alias("date_max"),
        exact_mean("ship_days", 2).alias("avg_ship_days"),
    )


MART_EXEC_KPIS_SQL = f"""
WITH s AS ({STAGED_LINES_SQL})
SELECT CAST(sum(sales) AS DECIMAL(18,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(18,2)) AS total_profit,
       {duck_round('sum(profit)::DOUBLE / nullif(sum(sales)::DOUBLE, 0) * 100', 2)} AS overall_margin_pct,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       min(order_date) AS date_min, max(order_date) AS date_max,
       {duck_round('avg(ship_days)', 2)} AS avg_ship_days
FROM s
"""


def mart_regional_performance(enriched: DataFrame) -> DataFrame:
    """Per (region, order_year): money, ratio margin, distinct orders and customers, the
    revenue rank within the year and growth against the region's previous year present."""
    grouped = enriched.groupBy("region", "order_year").agg(
        _money_sum("revenue").alias("total_revenue"),
        _money_sum("profit").alias("total_profit"),
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
    )
    by_year = Window.partitionBy("order_year").orderBy(F.desc_nulls_last("total_revenue"))
    by_region = Window.partitionBy("region").orderBy(F.asc_nulls_last("order_year"))
    previous = F.lag("total_revenue").over(by_region)
    return grouped.select(
        "region",
        "order_year",
        "total_revenue",
        "total_profit",
        _ratio_margin("total_profit", "total_revenue").alias("margin_pct"),
        "total_orders",
        "unique_customers",
        F.rank().over(by_year).alias("revenue_rank"),
        exact_ratio(F.col("total_revenue") - previous, previous, 2, scale=100).alias("yoy_growth"),
    )


MART_REGIONAL_PERFORMANCE_SQL = f"""
WITH s AS ({STAGED_LINES_SQL}),
g AS (
  SELECT region, CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(sum(sales) AS DECIMAL(18,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(18,2)) AS total_profit,
         count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers
  FROM s GROUP BY 1, 2
)
SELECT region, order_year, total_revenue, total_profit,
       {duck_round('total_profit::DOUBLE / nullif(total_revenue::DOUBLE, 0) * 100', 2)} AS margin_pct,
       total_orders, unique_customers,
       CAST(rank() OVER (PARTITION BY order_year ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       {duck_round('(total_revenue::DOUBLE - prev::DOUBLE) / nullif(prev::DOUBLE, 0) * 100', 2)} AS yoy_growth
FROM (SELECT *, lag(total_revenue) OVER (PARTITION BY region ORDER BY order_year ASC NULLS LAST) AS prev FROM g)
"""


def mart_product_performance(enriched: DataFrame) -> DataFrame:
    """Per product name within category and sub-category, ranked within category.

    Ranking runs after aggregation, on one row per product, in ranges of revenue.
    """
    grouped = enriched.groupBy("category", "sub_category", "product_name").agg(
        F.sum("revenue").alias("_revenue"),
        F.sum("profit").alias("_profit"),
        F.sum("quantity").cast("bigint").alias("total_units"),
    )
    ranked = with_rank(grouped, "category", "_revenue", "revenue_rank_in_category")
    return ranked.select(
        "category",
        "sub_category",
        "product_name",
        F.col("_revenue").cast(MONEY).alias("total_revenue"),
        F.col("_profit").cast(MONEY).alias("total_profit"),
        _ratio_margin("_profit", "_revenue").alias("margin_pct"),
        "total_units",
        "revenue_rank_in_category",
    )


MART_PRODUCT_PERFORMANCE_SQL = f"""
WITH s AS ({STAGED_LINES_SQL}),
g AS (
  SELECT category, sub_category, product_name, sum(sales) AS rev, sum(profit) AS prof,
         CAST(sum(quantity) AS BIGINT) AS total_units
  FROM s GROUP BY 1, 2, 3
)
SELECT category, sub_category, product_name, CAST(rev AS DECIMAL(18,2)) AS total_revenue,
       CAST(prof AS DECIMAL(18,2)) AS total_profit,
       {duck_round('prof::DOUBLE / nullif(rev::DOUBLE, 0) * 100', 2)} AS margin_pct, total_units,
       CAST(rank() OVER (PARTITION BY category ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank_in_category
FROM g
"""


def mart_segment_analysis(enriched: DataFrame) -> DataFrame:
    """Per (segment, order_year): money, ratio margin, revenue per distinct order, customers."""
    grouped = enriched.groupBy("segment", "order_year").agg(
        F.sum("revenue").alias("_revenue"),
        F.sum("profit").alias("_profit"),
        F.countDistinct("order_id").alias("_orders"),
        F.countDistinct("customer_id").alias("total_customers"),
    )
    return grouped.select(
        "segment",
        "order_year",
        F.col("_revenue").cast(MONEY).alias("total_revenue"),
        F.col("_profit").cast(MONEY).alias("total_profit"),
        _ratio_margin("_profit", "_revenue").alias("margin_pct"),
        exact_ratio("_revenue", "_orders", 2).alias("avg_order_value"),
        "total_customers",
    )


MART_SEGMENT_ANALYSIS_SQL = f"""
WITH s AS ({STAGED_LINES_SQL})
SELECT segment, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(sales) AS DECIMAL(18,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(18,2)) AS total_profit,
       {duck_round('sum(profit)::DOUBLE / nullif(sum(sales)::DOUBLE, 0) * 100', 2)} AS margin_pct,
       {duck_round('sum(sales)::DOUBLE / nullif(count(DISTINCT order_id), 0)::DOUBLE', 2)} AS avg_order_value,
       count(DISTINCT customer_id) AS total_customers
FROM s GROUP BY 1, 2
"""


def mart_state_performance(enriched: DataFrame) -> DataFrame:
    """Per (state, region): money, ratio margin, distinct orders and a rank over all states.

    The global rank needs one window partition; it holds one row per state, a
    dimension bounded by geography rather than by line volume.
    """
    grouped = enriched.groupBy("state", "region").agg(
        F.sum("revenue").alias("_revenue"),
        F.sum("profit").alias("_profit"),
        F.countDistinct("order_id").alias("total_orders"),
    )
    w = Window.orderBy(F.desc_nulls_last("_revenue"))
    return grouped.select(
        "state",
        "region",
        F.col("_revenue").cast(MONEY).alias("total_revenue"),
        F.col("_profit").cast(MONEY).alias("total_profit"),
        _ratio_margin("_profit", "_revenue").alias("margin_pct"),
        "total_orders",
        F.rank().over(w).alias("revenue_rank"),
    )


MART_STATE_PERFORMANCE_SQL = f"""
WITH s AS ({STAGED_LINES_SQL}),
g AS (SELECT state, region, sum(sales) AS rev, sum(profit) AS prof, count(DISTINCT order_id) AS total_orders FROM s GROUP BY 1, 2)
SELECT state, region, CAST(rev AS DECIMAL(18,2)) AS total_revenue, CAST(prof AS DECIMAL(18,2)) AS total_profit,
       {duck_round('prof::DOUBLE / nullif(rev::DOUBLE, 0) * 100', 2)} AS margin_pct, total_orders,
       CAST(rank() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM g
"""


def top_states(state_mart: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of the state mart by rank, then state and region."""
    return state_mart.orderBy(
        F.asc_nulls_last("revenue_rank"), F.asc_nulls_last("state"), F.asc_nulls_last("region")
    ).limit(k)


TOP_STATES_SQL = f"""
SELECT * FROM ({MART_STATE_PERFORMANCE_SQL})
ORDER BY revenue_rank ASC NULLS LAST, state ASC NULLS LAST, region ASC NULLS LAST LIMIT 10
"""


# ---------------------------------------------------------------- staging checks


def row_hash_duplicates(stg: DataFrame) -> DataFrame:
    """Row hashes carried by two or more staged lines, with line and distinct row_id counts."""
    return (
        stg.groupBy("row_hash")
        .agg(F.count(F.lit(1)).alias("line_count"), F.countDistinct("row_id").alias("distinct_row_ids"))
        .where(F.col("line_count") >= 2)
    )


ROW_HASH_DUPLICATES_SQL = f"""
SELECT row_hash, count(*) AS line_count, count(DISTINCT row_id) AS distinct_row_ids
FROM ({STAGED_LINES_SQL}) GROUP BY 1 HAVING count(*) >= 2
"""


def dimension_key_conflicts(stg: DataFrame) -> DataFrame:
    """Product and customer ids that carry more than one descriptive tuple."""

    def conflicts(entity: str, key: str, attrs: list[str]) -> DataFrame:
        return (
            stg.where(F.col(key).isNotNull())
            .select(key, *attrs)
            .distinct()
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("variant_count"))
            .where(F.col("variant_count") >= 2)
            .select(F.lit(entity).alias("entity"), F.col(key).alias("id"), "variant_count")
        )

    return conflicts("product", "product_id", ["product_name", "category", "sub_category"]).unionByName(
        conflicts("customer", "customer_id", ["customer_name", "segment"])
    )


DIMENSION_KEY_CONFLICTS_SQL = f"""
WITH s AS ({STAGED_LINES_SQL}),
p AS (SELECT DISTINCT product_id, product_name, category, sub_category FROM s WHERE product_id IS NOT NULL),
c AS (SELECT DISTINCT customer_id, customer_name, segment FROM s WHERE customer_id IS NOT NULL)
SELECT 'product' AS entity, product_id AS id, count(*) AS variant_count FROM p GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'customer', customer_id, count(*) FROM c GROUP BY 2 HAVING count(*) >= 2
"""
