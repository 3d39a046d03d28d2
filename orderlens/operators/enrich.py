"""The enriched sales fact and the checks around its derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import measures as M
from orderlens.functions.rules import is_anomaly
from orderlens.functions.text import clean_label
from orderlens.operators.lines import FACT_LINES_SQL, duck_round
from orderlens.operators.quantiles import exact_quantile
from orderlens.schema import LINE_COLUMNS

HIGH_VALUE_QUANTILE = 0.75

DERIVED_COLUMNS = [
    "is_anomaly", "revenue", "cost", "margin_pct", "unit_price", "discount_pct",
    "order_year", "order_month", "order_quarter", "ship_days", "category_clean",
    "sub_category_clean", "region_clean", "is_high_value_order", "profit_tier",
]
FACT_COLUMNS = LINE_COLUMNS + DERIVED_COLUMNS


def sales_quantile(lines: DataFrame, q: float = HIGH_VALUE_QUANTILE) -> Column:
    """Exact, linearly interpolated quantile of non-null sales, as a literal.

    The value is found by distributed selection (see ``quantiles``) and inlined,
    so no join is needed to compare every line with it.
    """
    return F.lit(exact_quantile(lines, "sales", q)).cast("double")


def with_line_measures(lines: DataFrame) -> DataFrame:
    """Add the per-line measures every dashboard panel uses."""
    return lines.withColumns(
        {
            "margin_pct": M.line_margin(),
            "order_year": F.year("order_date"),
            "order_month": M.order_month(),
        }
    )


def fact_sales(lines: DataFrame, quantile: float = HIGH_VALUE_QUANTILE) -> DataFrame:
    """Every fact line with the anomaly flag and the 14 derived columns.

    ``lines`` are fact lines (stripped text); columns beyond the 21 line columns
    (such as a source file name) are carried after the derived ones.  The high-value threshold is
    found first and compared with as a constant.
    """
    threshold = sales_quantile(lines, quantile)
    passthrough = [c for c in lines.columns if c not in LINE_COLUMNS]
    enriched = lines.select(
        *LINE_COLUMNS,
        is_anomaly().alias("is_anomaly"),
        F.col("sales").alias("revenue"),
        (F.col("sales") - F.col("profit")).alias("cost"),
        M.line_margin().alias("margin_pct"),
        M.unit_price().alias("unit_price"),
        (F.col("discount") * 100.0).alias("discount_pct"),
        F.year("order_date").alias("order_year"),
        M.order_month().alias("order_month"),
        M.order_quarter().alias("order_quarter"),
        M.ship_days().alias("ship_days"),
        clean_label("category").alias("category_clean"),
        F.col("sub_category").alias("sub_category_clean"),
        clean_label("region").alias("region_clean"),
        F.coalesce(F.col("sales") > threshold, F.lit(False)).alias("is_high_value_order"),
        *passthrough,
    )
    enriched = enriched.withColumn("profit_tier", M.etl_profit_tier("margin_pct", "profit"))
    return enriched.select(*FACT_COLUMNS, *passthrough)


def high_value_threshold(raw: DataFrame, quantile: float = HIGH_VALUE_QUANTILE) -> DataFrame:
    """The sales quantile and how many lines lie strictly above it."""
    threshold = sales_quantile(raw, quantile)
    return raw.agg(F.count_if(F.col("sales") > threshold).alias("high_value_lines")).select(
        threshold.cast("double").alias("p75_sales"), "high_value_lines"
    )


HIGH_VALUE_THRESHOLD_SQL = """
WITH p AS (SELECT quantile_cont(sales, 0.75) AS p75_sales FROM order_lines)
SELECT p75_sales, (SELECT count(*) FROM order_lines WHERE sales > p75_sales) AS high_value_lines FROM p
"""


def clean_labels(raw: DataFrame) -> DataFrame:
    """How raw category and region spellings map to their cleaned, title-cased form.

    Lines are counted per raw value first; the cleaning expression then runs once
    per distinct spelling rather than once per line.
    """
    counted = (
        raw.select("category", "region")
        .unpivot([], ["category", "region"], "dimension", "raw_value")
        .groupBy("dimension", "raw_value")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    return counted.select(
        "dimension", "raw_value", clean_label("raw_value").alias("clean_value"), "line_count"
    )


def profit_tier_compare(raw: DataFrame) -> DataFrame:
    """Cross-count the unrounded (ETL) and cent-rounded (SQL) profit tiers of lines
    that both paths keep."""
    kept = raw.where(F.col("sales").isNotNull() & F.col("quantity").isNotNull())
    sales_c, profit_c = M.to_cents("sales"), M.to_cents("profit")
    rounded_margin = M.exact_ratio(profit_c, sales_c, 2, scale=100)
    return (
        kept.select(
            M.etl_profit_tier(M.line_margin(), F.col("profit")).alias("etl_tier"),
            M.sql_profit_tier(rounded_margin, profit_c).alias("sql_tier"),
        )
        .groupBy("etl_tier", "sql_tier")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


_ETL_TIER_SQL = """CASE WHEN profit < 0 THEN 'Loss' WHEN m IS NULL THEN NULL WHEN m < 0 THEN 'Loss'
 WHEN m < 10 THEN 'Low' WHEN m < 20 THEN 'Medium' ELSE 'High' END"""

PROFIT_TIER_COMPARE_SQL = f"""
WITH k AS (
  SELECT profit,
         CASE WHEN sales = 0 THEN 0.0 ELSE profit / sales * 100 END AS m,
         CAST(ROUND(CAST(CAST(sales AS VARCHAR) AS DECIMAL(18,4)), 2) AS DECIMAL(18,2)) AS sc,
         CAST(ROUND(CAST(CAST(profit AS VARCHAR) AS DECIMAL(18,4)), 2) AS DECIMAL(18,2)) AS pc
  FROM order_lines WHERE sales IS NOT NULL AND quantity IS NOT NULL
), r AS (SELECT *, {duck_round('pc::DOUBLE / nullif(sc::DOUBLE, 0) * 100', 2)} AS rm FROM k)
SELECT {_ETL_TIER_SQL} AS etl_tier,
       CASE WHEN pc < 0 THEN 'Loss' WHEN rm < 10 THEN 'Low' WHEN rm >= 10 AND rm <= 20 THEN 'Medium' ELSE 'High' END AS sql_tier,
       count(*) AS line_count
FROM r GROUP BY 1, 2
"""

_DUCK_TITLE = (
    "array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
    "lambda x: upper(x[1]) || lower(x[2:])), '')"
)


def duck_clean_label(col: str) -> str:
    from orderlens.operators.lines import _duck_strip

    return _DUCK_TITLE.format(c=_duck_strip(col))


CLEAN_LABELS_SQL = f"""
WITH u AS (
  SELECT 'category' AS dimension, category AS raw_value FROM order_lines
  UNION ALL SELECT 'region', region FROM order_lines
)
SELECT dimension, raw_value, CASE WHEN raw_value IS NULL THEN NULL ELSE {duck_clean_label('raw_value')} END AS clean_value,
       count(*) AS line_count
FROM u GROUP BY 1, 2
"""

FACT_SALES_SQL = f"""
WITH f AS ({FACT_LINES_SQL}),
p AS (SELECT quantile_cont(sales, 0.75) AS p75 FROM f),
d AS (
  SELECT f.*,
    coalesce(sales <= 0, false) OR coalesce(discount < 0 OR discount > 0.8, false)
      OR coalesce(quantity <= 0, false) OR coalesce(profit > sales, false) AS is_anomaly,
    CASE WHEN sales = 0 THEN 0.0 ELSE profit / sales * 100 END AS m
  FROM f
)
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city,
       state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount,
       profit, is_anomaly, sales AS revenue, sales - profit AS cost, m AS margin_pct,
       CASE WHEN quantity = 0 THEN 0.0 ELSE sales / quantity END AS unit_price,
       discount * 100 AS discount_pct, CAST(year(order_date) AS INTEGER) AS order_year,
       strftime(order_date, '%Y-%m') AS order_month,
       'Q' || quarter(order_date) || ' ' || year(order_date) AS order_quarter,
       CAST(date_diff('day', order_date, ship_date) AS INTEGER) AS ship_days,
       CASE WHEN category IS NULL THEN NULL ELSE {_DUCK_TITLE.format(c='category')} END AS category_clean,
       sub_category AS sub_category_clean,
       CASE WHEN region IS NULL THEN NULL ELSE {_DUCK_TITLE.format(c='region')} END AS region_clean,
       coalesce(sales > (SELECT p75 FROM p), false) AS is_high_value_order,
       {_ETL_TIER_SQL} AS profit_tier
FROM d
"""
