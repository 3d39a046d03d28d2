"""Dashboard panels over fact lines: breakdowns, top-k lists, the growth matrix,
the discount-margin fit and its scatter sample.

Every panel aggregates first; windows, ranks and fits run on the aggregated rows
(categories, regions, months), and top-k lists use Spark's bounded top-k rather
than a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import measures as M
from orderlens.operators.lines import FACT_LINES_SQL, duck_round

TOP_K = 10
SAMPLE_SIZE = 2000
SAMPLE_SEED = 42
LINE_POINTS = 50
# Discount from which margins are compared.
DISCOUNT_LIMIT = 0.2

# The dashboard's five filter dimensions as (dimension label, value as text).
FILTER_OPTION_DIMENSIONS = ["year", "region", "category", "segment", "ship_mode"]


def _m(fact: DataFrame) -> DataFrame:
    if "margin_pct" in fact.columns:
        return fact
    return fact.withColumn("margin_pct", M.line_margin())


def region_profit_tier(fact: DataFrame) -> DataFrame:
    """Mean line margin of each region and its profit tier."""
    return (
        _m(fact)
        .groupBy("region")
        .agg(F.avg("margin_pct").alias("avg_margin_pct"))
        .withColumn("tier", M.mean_margin_tier("avg_margin_pct"))
    )


def revenue_by_region(fact: DataFrame) -> DataFrame:
    """Revenue, mean margin and tier per region, by ascending revenue."""
    return (
        _m(fact)
        .groupBy("region")
        .agg(F.sum("sales").alias("revenue"), F.avg("margin_pct").alias("avg_margin_pct"))
        .withColumn("tier", M.mean_margin_tier("avg_margin_pct"))
        .orderBy(F.asc_nulls_last("revenue"), F.asc_nulls_last("region"))
    )


def monthly_margin_trend(fact: DataFrame) -> DataFrame:
    """Monthly revenue, profit, distinct orders and ratio margin."""
    return (
        fact.groupBy(M.order_month().alias("order_month"))
        .agg(
            F.sum("sales").alias("revenue"),
            F.sum("profit").alias("profit"),
            F.countDistinct("order_id").alias("orders"),
        )
        .withColumn("margin_pct", M.ratio_pct("profit", "revenue"))
        .orderBy(F.asc_nulls_last("order_month"))
    )


def category_share(fact: DataFrame) -> DataFrame:
    """Revenue per category, its share of the total and the total in millions.

    The total is a window over the aggregated categories, one row each.
    """
    cats = fact.groupBy("category").agg(F.sum("sales").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return (
        cats.withColumn("_total", total)
        .select(
            "category",
            "revenue",
            M.ratio_pct("revenue", "_total").alias("share_pct"),
            (F.col("_total") / 1_000_000.0).alias("total_millions"),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category"))
    )


def revenue_by_segment(fact: DataFrame) -> DataFrame:
    """Revenue per customer segment, by descending revenue."""
    return (
        fact.groupBy("segment")
        .agg(F.sum("sales").alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("segment"))
    )


def subcategory_performance(fact: DataFrame) -> DataFrame:
    """Revenue, profit, units and mean margin per (category, sub_category)."""
    return _m(fact).groupBy("category", "sub_category").agg(
        M.exact_sum("sales").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.avg("margin_pct").alias("avg_margin_pct"),
    )


def category_rollup(fact: DataFrame) -> DataFrame:
    """Treemap totals: leaves per sub-category, then each category and all lines, with
    revenue summed and margin weighted by leaf revenue."""
    leaves = _m(fact).groupBy("category", "sub_category").agg(
        F.sum("sales").alias("revenue"), F.avg("margin_pct").alias("m")
    )
    both = F.col("revenue").isNotNull() & F.col("m").isNotNull()
    weighted = F.sum(F.when(both, F.col("revenue") * F.col("m")))
    weight = F.sum(F.when(both, F.col("revenue")))
    parent_margin = F.when(weight != 0, F.try_divide(weighted, weight))
    # Leaves are one row per sub-category, so the rollup runs on a small input.
    rolled = (
        leaves.rollup("category")
        .agg(F.sum("revenue").alias("revenue"), parent_margin.alias("margin_pct"), F.grouping_id().alias("_g"))
        .select(
            F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit("category")).alias("level"),
            "category",
            F.lit(None).cast("string").alias("sub_category"),
            "revenue",
            "margin_pct",
        )
    )
    leaf_rows = leaves.select(
        F.lit("sub_category").alias("level"), "category", "sub_category", "revenue", F.col("m").alias("margin_pct")
    )
    return leaf_rows.unionByName(rolled)


def top_subcategories(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` sub-categories with the highest revenue."""
    return (
        subcategory_performance(fact)
        .where(F.col("revenue").isNotNull())
        .orderBy(F.desc("revenue"), F.asc_nulls_last("category"), F.asc_nulls_last("sub_category"))
        .limit(k)
    )


def bottom_subcategories(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` sub-categories with the lowest mean margin, loss makers marked."""
    return (
        subcategory_performance(fact)
        .where(F.col("avg_margin_pct").isNotNull())
        .orderBy(F.asc("avg_margin_pct"), F.asc_nulls_last("category"), F.asc_nulls_last("sub_category"))
        .limit(k)
        .withColumn("is_loss", F.col("avg_margin_pct") < 0)
    )


def revenue_by_region_year(fact: DataFrame) -> DataFrame:
    """Revenue per (order_year, region)."""
    return (
        fact.groupBy(F.year("order_date").alias("order_year"), "region")
        .agg(F.sum("sales").alias("revenue"))
        .orderBy(F.asc_nulls_last("order_year"), F.asc_nulls_last("region"))
    )


def yoy_growth_matrix(fact: DataFrame) -> DataFrame:
    """Growth per region for each pair of adjacent years present in the lines, using
    the absolute previous revenue, in long form (one row per region and pair).

    The list of years is a one-row aggregate (bounded by the calendar); each region
    expands it into its pairs, so no cross join of data-sized inputs occurs.
    """
    with_year = fact.withColumn("_year", F.year("order_date"))
    rev = with_year.groupBy("region", "_year").agg(F.sum("sales").alias("rev"))
    years = with_year.where(F.col("_year").isNotNull()).agg(F.sort_array(F.collect_set("_year")).alias("ys"))
    n_pairs = F.greatest(F.size("ys") - 1, F.lit(0))
    grid = (
        rev.select("region")
        .distinct()
        .select("region", years.scalar().alias("ys"))
        .select(
            "region",
            F.inline(
                F.arrays_zip(
                    F.slice("ys", 1, n_pairs).alias("from_year"),
                    F.slice("ys", 2, n_pairs).alias("to_year"),
                )
            ),
        )
    )
    by_key = (
        rev.where(F.col("_year").isNotNull())
        .groupBy("region")
        .agg(F.map_from_entries(F.collect_list(F.struct("_year", "rev"))).alias("by_year"))
        .withColumnRenamed("region", "_region")
    )
    joined = grid.join(by_key, grid["region"].eqNullSafe(by_key["_region"]), "left")
    rev_from = F.col("by_year")[F.col("from_year")]
    rev_to = F.col("by_year")[F.col("to_year")]
    return joined.select(
        "region",
        F.col("from_year").cast("int").alias("from_year"),
        F.col("to_year").cast("int").alias("to_year"),
        F.concat(F.col("from_year").cast("string"), F.lit("→"), F.col("to_year").cast("string")).alias("period"),
        F.round(M.abs_change_pct(rev_to, rev_from), 1).alias("growth_pct"),
    )


def ship_mode_summary(fact: DataFrame) -> DataFrame:
    """Distinct orders and mean shipping days per ship mode, by descending orders."""
    return (
        fact.groupBy("ship_mode")
        .agg(F.countDistinct("order_id").alias("order_count"), F.avg(M.ship_days()).alias("avg_ship_days"))
        .orderBy(F.desc("order_count"), F.asc_nulls_last("ship_mode"))
    )


def top_customers(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` (customer name, segment) groups with the highest revenue; customers
    sharing a name merge, as the dashboard shows names."""
    return (
        fact.where(F.col("customer_name").isNotNull())
        .groupBy("customer_name", "segment")
        .agg(M.exact_sum("sales").alias("revenue"))
        .where(F.col("revenue").isNotNull())
        .orderBy(F.desc("revenue"), F.asc_nulls_last("customer_name"), F.asc_nulls_last("segment"))
        .limit(k)
    )


def order_totals(fact: DataFrame) -> DataFrame:
    """Lines, units, revenue and profit per non-null order."""
    return (
        fact.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("sales").alias("revenue"),
            F.sum("profit").alias("profit"),
        )
    )


def filter_options(fact: DataFrame) -> DataFrame:
    """Distinct non-null values offered by the five dashboard filters."""
    values = fact.select(
        F.year("order_date").cast("string").alias("year"), "region", "category", "segment", "ship_mode"
    )
    return (
        values.unpivot([], FILTER_OPTION_DIMENSIONS, "dimension", "value")
        .where(F.col("value").isNotNull())
        .distinct()
    )


# ---------------------------------------------------------------- discount vs margin


def discount_margin_points(fact: DataFrame) -> DataFrame:
    """(x, y) = (discount in percent, line margin) where both are known."""
    return (
        _m(fact)
        .select((F.col("discount") * 100.0).alias("x"), F.col("margin_pct").alias("y"), "category")
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )


def _fit_aggs() -> list[F.Column]:
    # Where all discounts are equal there is no line, though rounding may leave them some variance.
    varied = F.min("x") < F.max("x")
    return [
        F.when(varied, F.regr_slope("y", "x")).alias("slope"),
        F.when(varied, F.regr_intercept("y", "x")).alias("intercept"),
        F.count(F.lit(1)).alias("n_points"),
    ]


def discount_margin_fit(fact: DataFrame) -> DataFrame:
    """Ordinary least-squares line of margin on discount over all lines; the fit is a
    handful of additive sums, so it needs no sample."""
    return discount_margin_points(fact).agg(*_fit_aggs())


def discount_margin_fit_by_category(fact: DataFrame) -> DataFrame:
    """The least-squares line per product category."""
    return discount_margin_points(fact).groupBy("category").agg(*_fit_aggs())


def discount_margin_line(fact: DataFrame, points: int = LINE_POINTS) -> DataFrame:
    """``points`` evenly spaced fitted values from the smallest to the largest discount."""
    fit = discount_margin_points(fact).agg(
        *_fit_aggs(), F.min("x").alias("x_min"), F.max("x").alias("x_max")
    )
    last = points - 1
    return (
        fit.where(F.col("slope").isNotNull() & F.col("intercept").isNotNull())
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("i"))
        .withColumn("x", F.col("x_min") + F.col("i") * (F.col("x_max") - F.col("x_min")) / float(last))
        .select(F.col("i").cast("int"), "x", (F.col("slope") * F.col("x") + F.col("intercept")).alias("y"))
    )


def discount_margin_sample(fact: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """``n`` lines drawn uniformly without replacement for the scatter chart.

    Each line gets a seeded random key and the ``n`` smallest keys win; Spark keeps
    only ``n`` candidates per partition, so the sample never needs a full sort.
    """
    return (
        _m(fact)
        .select("row_id", (F.col("discount") * 100.0).alias("discount_pct"), "margin_pct", "category")
        .withColumn("_key", F.rand(seed))
        .orderBy("_key")
        .limit(n)
        .drop("_key")
    )


def discount_margin_fit_sampled(fact: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """The least-squares line fitted on the scatter sample only, as the chart shows it."""
    sample = discount_margin_sample(fact, n, seed)
    points = sample.select(F.col("discount_pct").alias("x"), F.col("margin_pct").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    return points.agg(*_fit_aggs())


# ---------------------------------------------------------------- reference SQL

_DUCK_MARGIN = "CASE WHEN sales = 0 THEN 0.0 ELSE profit / sales * 100 END"
_F = f"(SELECT *, {_DUCK_MARGIN} AS m FROM ({FACT_LINES_SQL}))"
_DUCK_TIER = "CASE WHEN {m} < 0 THEN 'Loss' WHEN {m} < 10 THEN 'Low' WHEN {m} <= 20 THEN 'Medium' ELSE 'High' END"

REGION_PROFIT_TIER_SQL = f"SELECT region, avg(m) AS avg_margin_pct, {_DUCK_TIER.format(m='avg(m)')} AS tier FROM {_F} GROUP BY 1"
REVENUE_BY_REGION_SQL = (
    f"SELECT region, sum(sales) AS revenue, avg(m) AS avg_margin_pct, {_DUCK_TIER.format(m='avg(m)')} AS tier FROM {_F} GROUP BY 1"
)
MONTHLY_MARGIN_TREND_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS order_month, sum(sales) AS revenue, sum(profit) AS profit,
       count(DISTINCT order_id) AS orders, sum(profit) / nullif(sum(sales), 0) * 100 AS margin_pct
FROM {_F} GROUP BY 1
"""
CATEGORY_SHARE_SQL = f"""
WITH c AS (SELECT category, sum(sales) AS revenue FROM {_F} GROUP BY 1), t AS (SELECT sum(revenue) AS tot FROM c)
SELECT category, revenue, revenue / nullif(tot, 0) * 100 AS share_pct, tot / 1000000.0 AS total_millions FROM c, t
"""
REVENUE_BY_SEGMENT_SQL = f"SELECT segment, sum(sales) AS revenue FROM {_F} GROUP BY 1"
SUBCATEGORY_PERFORMANCE_SQL = f"""
SELECT category, sub_category, sum(sales) AS revenue, sum(profit) AS profit, CAST(sum(quantity) AS BIGINT) AS units,
       avg(m) AS avg_margin_pct FROM {_F} GROUP BY 1, 2
"""
CATEGORY_ROLLUP_SQL = f"""
WITH l AS (SELECT category, sub_category, sum(sales) AS revenue, avg(m) AS m FROM {_F} GROUP BY 1, 2)
SELECT 'sub_category' AS level, category, sub_category, revenue, m AS margin_pct FROM l
UNION ALL
SELECT 'category', category, NULL, sum(revenue),
       CASE WHEN sum(revenue) FILTER (WHERE revenue IS NOT NULL AND m IS NOT NULL) <> 0 THEN
         sum(revenue * m) FILTER (WHERE revenue IS NOT NULL AND m IS NOT NULL)
         / sum(revenue) FILTER (WHERE revenue IS NOT NULL AND m IS NOT NULL) END
FROM l GROUP BY category
UNION ALL
SELECT 'all', NULL, NULL, sum(revenue),
       CASE WHEN sum(revenue) FILTER (WHERE revenue IS NOT NULL AND m IS NOT NULL) <> 0 THEN
         sum(revenue * m) FILTER (WHERE revenue IS NOT NULL AND m IS NOT NULL)
         / sum(revenue) FILTER (WHERE revenue IS NOT NULL AND m IS NOT NULL) END
FROM l
"""
TOP_SUBCATEGORIES_SQL = f"""
SELECT * FROM ({SUBCATEGORY_PERFORMANCE_SQL}) WHERE revenue IS NOT NULL
ORDER BY revenue DESC, category ASC NULLS LAST, sub_category ASC NULLS LAST LIMIT 10
"""
BOTTOM_SUBCATEGORIES_SQL = f"""
SELECT *, avg_margin_pct < 0 AS is_loss FROM ({SUBCATEGORY_PERFORMANCE_SQL}) WHERE avg_margin_pct IS NOT NULL
ORDER BY avg_margin_pct ASC, category ASC NULLS LAST, sub_category ASC NULLS LAST LIMIT 10
"""
REVENUE_BY_REGION_YEAR_SQL = f"SELECT CAST(year(order_date) AS INTEGER) AS order_year, region, sum(sales) AS revenue FROM {_F} GROUP BY 1, 2"
YOY_GROWTH_MATRIX_SQL = f"""
WITH f AS {_F},
r AS (SELECT region, year(order_date) AS y, sum(sales) AS rev FROM f GROUP BY 1, 2),
ys AS (SELECT DISTINCT year(order_date) AS y FROM f WHERE order_date IS NOT NULL),
p AS (SELECT y AS from_year, lead(y) OVER (ORDER BY y) AS to_year FROM ys),
g AS (SELECT DISTINCT region FROM r)
SELECT g.region, CAST(p.from_year AS INTEGER) AS from_year, CAST(p.to_year AS INTEGER) AS to_year,
       p.from_year || '→' || p.to_year AS period,
       {duck_round('(b.rev - a.rev) / nullif(abs(a.rev), 0) * 100', 1)} AS growth_pct
FROM g JOIN p ON p.to_year IS NOT NULL
LEFT JOIN r a ON a.region IS NOT DISTINCT FROM g.region AND a.y = p.from_year
LEFT JOIN r b ON b.region IS NOT DISTINCT FROM g.region AND b.y = p.to_year
"""
SHIP_MODE_SUMMARY_SQL = f"""
SELECT ship_mode, count(DISTINCT order_id) AS order_count, avg(date_diff('day', order_date, ship_date)) AS avg_ship_days
FROM {_F} GROUP BY 1
"""
TOP_CUSTOMERS_SQL = f"""
SELECT customer_name, segment, sum(sales) AS revenue FROM {_F} WHERE customer_name IS NOT NULL GROUP BY 1, 2
HAVING sum(sales) IS NOT NULL ORDER BY revenue DESC, customer_name ASC NULLS LAST, segment ASC NULLS LAST LIMIT 10
"""
ORDER_TOTALS_SQL = f"""
SELECT order_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units, sum(sales) AS revenue, sum(profit) AS profit
FROM {_F} WHERE order_id IS NOT NULL GROUP BY 1
"""
FILTER_OPTIONS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'year' AS dimension, CAST(year(order_date) AS VARCHAR) AS value FROM {_F}
  UNION ALL SELECT 'region', region FROM {_F}
  UNION ALL SELECT 'category', category FROM {_F}
  UNION ALL SELECT 'segment', segment FROM {_F}
  UNION ALL SELECT 'ship_mode', ship_mode FROM {_F}
) WHERE value IS NOT NULL
"""
_POINTS = f"(SELECT discount * 100 AS x, m AS y, category FROM {_F} WHERE discount IS NOT NULL AND m IS NOT NULL)"
DISCOUNT_MARGIN_FIT_SQL = f"SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*) AS n_points FROM {_POINTS}"
DISCOUNT_MARGIN_FIT_BY_CATEGORY_SQL = (
    f"SELECT category, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*) AS n_points FROM {_POINTS} GROUP BY 1"
)
DISCOUNT_MARGIN_LINE_SQL = f"""
WITH fit AS (SELECT regr_slope(y, x) AS s, regr_intercept(y, x) AS b, min(x) AS lo, max(x) AS hi FROM {_POINTS})
SELECT CAST(i AS INTEGER) AS i, lo + i * (hi - lo) / 49.0 AS x, s * (lo + i * (hi - lo) / 49.0) + b AS y
FROM fit, range(0, 50) t(i) WHERE s IS NOT NULL AND b IS NOT NULL
"""


def revenue_by_state(fact: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Revenue and mean margin per state with its code, for the map; lines are reduced to states first."""
    states = _m(fact).groupBy("state").agg(F.sum("sales").alias("revenue"), F.avg("margin_pct").alias("avg_margin_pct"))
    return _coded(states, state_codes).select("state", "revenue", "avg_margin_pct", "state_code")


def state_code_lookup(raw: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Every spelling of a state in the raw lines, its code if it is spelt as in the list, and its lines."""
    spellings = raw.groupBy("state").agg(F.count(F.lit(1)).alias("line_count"))
    return _coded(spellings, state_codes).select("state", "state_code", "line_count")


def _coded(states: DataFrame, state_codes: DataFrame) -> DataFrame:
    return states.join(state_codes, F.col("state") == F.col("state_name"), "left")


REVENUE_BY_STATE_SQL = f"""
WITH s AS (SELECT state, sum(sales) AS revenue, avg(CASE WHEN sales = 0 THEN 0.0 ELSE profit / sales * 100 END) AS avg_margin_pct
           FROM ({FACT_LINES_SQL}) GROUP BY 1)
SELECT s.*, state_code FROM s LEFT JOIN state_codes ON state = state_name
"""

STATE_CODE_LOOKUP_SQL = """
WITH s AS (SELECT state, count(*) AS line_count FROM order_lines GROUP BY 1)
SELECT state, state_code, line_count FROM s LEFT JOIN state_codes ON state = state_name
"""


def category_margin_trend(fact: DataFrame) -> DataFrame:
    """Monthly revenue, profit and ratio margin per category."""
    sums = fact.groupBy("category", M.order_month().alias("order_month")).agg(F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"))
    return sums.withColumn("margin_pct", M.ratio_pct("profit", "revenue"))


CATEGORY_MARGIN_TREND_SQL = f"""
SELECT category, strftime(order_date, '%Y-%m') AS order_month, sum(sales) AS revenue, sum(profit) AS profit,
       sum(profit) / nullif(sum(sales), 0) * 100 AS margin_pct
FROM ({FACT_LINES_SQL}) GROUP BY 1, 2
"""


def discount_loss_makers(fact: DataFrame, limit: float = DISCOUNT_LIMIT) -> DataFrame:
    """Lines, profit and margin of each sub-category up to a discount and beyond it, marking
    those that earn money below and lose it above."""
    sides = {"low": F.col("discount") <= limit, "high": F.col("discount") > limit}
    sums = [total for side, inside in sides.items() for total in (
        F.count_if(inside).alias(f"{side}_lines"),
        F.sum(F.when(inside, F.col("profit"))).alias(f"{side}_profit"),
        F.sum(F.when(inside, F.col("sales"))).alias(f"{side}_sales"),
    )]
    grouped = fact.where("discount is not null").groupBy("category", "sub_category").agg(*sums)
    loses = F.coalesce((F.col("low_profit") >= 0) & (F.col("high_profit") < 0), F.lit(False))
    return grouped.select(
        "category", "sub_category", "low_lines", "high_lines", "low_profit", "high_profit",
        M.ratio_pct("low_profit", "low_sales").alias("low_margin_pct"),
        M.ratio_pct("high_profit", "high_sales").alias("high_margin_pct"),
        loses.alias("loses_by_discount"),
    )


DISCOUNT_LOSS_MAKERS_SQL = f"""
WITH f AS (SELECT *, discount <= 0.2 AS low FROM ({FACT_LINES_SQL}) WHERE discount IS NOT NULL)
SELECT category, sub_category, count(*) FILTER (low) AS low_lines, count(*) FILTER (NOT low) AS high_lines,
       sum(profit) FILTER (low) AS low_profit, sum(profit) FILTER (NOT low) AS high_profit,
       low_profit / nullif(sum(sales) FILTER (low), 0) * 100 AS low_margin_pct,
       high_profit / nullif(sum(sales) FILTER (NOT low), 0) * 100 AS high_margin_pct,
       coalesce(low_profit >= 0 AND high_profit < 0, false) AS loses_by_discount
FROM f GROUP BY 1, 2
"""
