"""ETL reports and the executive summary, over fact lines with line measures.

Conventions: a null key is its own group; sums skip nulls and are null when every
value is null; distinct counts skip null ids; ``avg_margin_pct`` is always the mean
of line margins, while ratio margins are sum(profit) / sum(sales).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import measures as M
from orderlens.operators.lines import FACT_LINES_SQL, duck_round
from orderlens.operators.ranking import with_rank
from orderlens.session import materialize

# Dimensions ranked by revenue in the executive summary: (output column, line column).
LEADER_DIMENSIONS = [
    ("top_region", "region"),
    ("top_category", "category"),
    ("top_segment", "segment"),
    ("top_state", "state"),
    ("top_product", "product_name"),
]

# Breakdowns of the executive summary: (name, key column); month also sums profit.
BREAKDOWNS = ["month", "region", "category", "segment"]


def _margin_lines(fact: DataFrame) -> DataFrame:
    if "margin_pct" in fact.columns:
        return fact
    return fact.withColumn("margin_pct", M.line_margin())


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Monthly revenue, profit, orders, units, mean line margin and revenue growth
    against the previous month present (gaps are skipped, not filled)."""
    monthly = (
        _margin_lines(fact)
        .groupBy(M.order_month().alias("order_month"))
        .agg(
            F.sum("sales").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
            F.countDistinct("order_id").alias("total_orders"),
            F.sum("quantity").cast("bigint").alias("total_units"),
            F.avg("margin_pct").alias("avg_margin_pct"),
        )
    )
    w = Window.orderBy(F.asc_nulls_last("order_month"))
    return monthly.withColumn(
        "mom_revenue_growth_pct", M.growth_pct("total_revenue", F.lag("total_revenue").over(w))
    )


MONTHLY_TREND_SQL = f"""
WITH f AS ({FACT_LINES_SQL}),
g AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, sum(sales) AS total_revenue, sum(profit) AS total_profit,
         count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_units,
         avg(CASE WHEN sales = 0 THEN 0.0 ELSE profit / sales * 100 END) AS avg_margin_pct
  FROM f GROUP BY 1
)
SELECT *, (total_revenue / nullif(lag(total_revenue) OVER (ORDER BY order_month ASC NULLS LAST), 0) - 1) * 100 AS mom_revenue_growth_pct
FROM g
"""


def regional_performance(fact: DataFrame) -> DataFrame:
    """Per (region, year): revenue, profit, mean margin, orders, customers and growth
    against the region's previous year present."""
    grouped = (
        _margin_lines(fact)
        .groupBy("region", F.year("order_date").alias("year"))
        .agg(
            F.sum("sales").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
            F.avg("margin_pct").alias("avg_margin_pct"),
            F.countDistinct("order_id").alias("total_orders"),
            F.countDistinct("customer_id").alias("total_customers"),
        )
    )
    w = Window.partitionBy("region").orderBy(F.asc_nulls_last("year"))
    return grouped.withColumn("yoy_growth_pct", M.growth_pct("total_revenue", F.lag("total_revenue").over(w)))


REGIONAL_PERFORMANCE_SQL = f"""
WITH f AS ({FACT_LINES_SQL}),
g AS (
  SELECT region, CAST(year(order_date) AS INTEGER) AS year, sum(sales) AS total_revenue, sum(profit) AS total_profit,
         avg(CASE WHEN sales = 0 THEN 0.0 ELSE profit / sales * 100 END) AS avg_margin_pct,
         count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers
  FROM f GROUP BY 1, 2
)
SELECT *, (total_revenue / nullif(lag(total_revenue) OVER (PARTITION BY region ORDER BY year ASC NULLS LAST), 0) - 1) * 100 AS yoy_growth_pct
FROM g
"""


def product_performance(fact: DataFrame) -> DataFrame:
    """Per product name within category and sub-category, ranked by revenue within
    category.  A hot product is absorbed by partial aggregation before the shuffle."""
    grouped = (
        _margin_lines(fact)
        .groupBy("category", "sub_category", "product_name")
        .agg(
            M.exact_sum("sales").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
            F.avg("margin_pct").alias("avg_margin_pct"),
            F.sum("quantity").cast("bigint").alias("total_units"),
            F.countDistinct("order_id").alias("order_count"),
        )
    )
    return with_rank(grouped, "category", "total_revenue", "revenue_rank")


PRODUCT_PERFORMANCE_SQL = f"""
WITH f AS ({FACT_LINES_SQL}),
g AS (
  SELECT category, sub_category, product_name, sum(sales) AS total_revenue, sum(profit) AS total_profit,
         avg(CASE WHEN sales = 0 THEN 0.0 ELSE profit / sales * 100 END) AS avg_margin_pct,
         CAST(sum(quantity) AS BIGINT) AS total_units, count(DISTINCT order_id) AS order_count
  FROM f GROUP BY 1, 2, 3
)
SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM g
"""


def segment_performance(fact: DataFrame) -> DataFrame:
    """Per (segment, year): money, mean margin, mean order value, customers and the
    share of customers with two or more distinct orders in the group.

    Lines are first reduced to one row per (segment, year, customer, order), which is
    stored; the order-level, customer-level and group totals are all read from there.
    """
    lines = _margin_lines(fact).withColumn("year", F.year("order_date"))
    keys = ["segment", "year"]
    grain = materialize(lines.groupBy(*keys, "customer_id", "order_id").agg(
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.sum("margin_pct").alias("margin_sum"),
        F.count("margin_pct").alias("margin_n"),
    ))
    totals = grain.groupBy(*keys).agg(
        F.sum("sales").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.try_divide(F.sum("margin_sum"), F.sum("margin_n").cast("double")).alias("avg_margin_pct"),
    )
    orders = (
        grain.where(F.col("order_id").isNotNull())
        .groupBy(*keys, "order_id")
        .agg(F.sum("sales").alias("order_sales"))
        .groupBy(*keys)
        .agg(F.avg("order_sales").alias("avg_order_value"))
    )
    customers = (
        grain.where(F.col("customer_id").isNotNull())
        .groupBy(*keys, "customer_id")
        .agg(F.countDistinct("order_id").alias("n_orders"))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.count_if(F.col("n_orders") >= 2).alias("repeat_customers"),
        )
    )
    joined = _join_null_safe(_join_null_safe(totals, orders, keys), customers, keys)
    return joined.select(
        *keys,
        "total_revenue",
        "total_profit",
        "avg_margin_pct",
        "avg_order_value",
        F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
        F.coalesce(
            F.round(F.try_divide(F.col("repeat_customers").cast("double"), F.col("total_customers").cast("double")), 4),
            F.lit(0.0),
        ).alias("repeat_customer_rate"),
    )


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys where null matches null (null keys form their own group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


SEGMENT_PERFORMANCE_SQL = f"""
WITH f AS (SELECT *, CAST(year(order_date) AS INTEGER) AS year,
           CASE WHEN sales = 0 THEN 0.0 ELSE profit / sales * 100 END AS m
           FROM ({FACT_LINES_SQL})),
t AS (SELECT segment, year, sum(sales) AS total_revenue, sum(profit) AS total_profit, avg(m) AS avg_margin_pct FROM f GROUP BY 1, 2),
o AS (SELECT segment, year, avg(s) AS avg_order_value FROM
        (SELECT segment, year, order_id, sum(sales) AS s FROM f WHERE order_id IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2),
c AS (SELECT segment, year, count(*) AS total_customers, count(*) FILTER (WHERE n >= 2) AS rep FROM
        (SELECT segment, year, customer_id, count(DISTINCT order_id) AS n FROM f WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3)
      GROUP BY 1, 2)
SELECT t.segment, t.year, total_revenue, total_profit, avg_margin_pct, avg_order_value,
       coalesce(total_customers, 0) AS total_customers,
       coalesce({duck_round('rep::DOUBLE / nullif(total_customers, 0)', 4)}, 0.0) AS repeat_customer_rate
FROM t LEFT JOIN o ON t.segment IS NOT DISTINCT FROM o.segment AND t.year IS NOT DISTINCT FROM o.year
       LEFT JOIN c ON t.segment IS NOT DISTINCT FROM c.segment AND t.year IS NOT DISTINCT FROM c.year
"""


# ---------------------------------------------------------------- executive summary


def summary_totals(fact: DataFrame) -> DataFrame:
    """Headline totals: rounded money and ratio margin, distinct counts, ISO date range
    and mean shipping days."""
    return fact.agg(
        F.round(F.sum("sales"), 2).alias("total_revenue"),
        F.round(F.sum("profit"), 2).alias("total_profit"),
        F.round(M.ratio_pct(F.sum("profit"), F.sum("sales")), 2).alias("overall_margin_pct"),
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("total_customers"),
        F.countDistinct("product_id").alias("total_products"),
        F.date_format(F.min("order_date"), "yyyy-MM-dd").alias("date_start"),
        F.date_format(F.max("order_date"), "yyyy-MM-dd").alias("date_end"),
        F.round(F.avg(M.ship_days()), 2).alias("avg_ship_days"),
    )


SUMMARY_TOTALS_SQL = f"""
SELECT {duck_round('sum(sales)', 2)} AS total_revenue, {duck_round('sum(profit)', 2)} AS total_profit,
       {duck_round('sum(profit) / nullif(sum(sales), 0) * 100', 2)} AS overall_margin_pct,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT product_id) AS total_products,
       strftime(min(order_date), '%Y-%m-%d') AS date_start, strftime(max(order_date), '%Y-%m-%d') AS date_end,
       {duck_round("avg(date_diff('day', order_date, ship_date))", 2)} AS avg_ship_days
FROM ({FACT_LINES_SQL})
"""


def dimension_sums(fact: DataFrame, dimensions: list[str]) -> DataFrame:
    """Revenue, profit and mean line margin of every value of each dimension, from one pass over the lines."""
    keyed = _margin_lines(fact).select(
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), _breakdown_key(d).alias("key")) for d in dimensions])),
        "sales", "profit", "margin_pct",
    )
    return keyed.groupBy("dimension", "key").agg(
        M.exact_sum("sales").alias("revenue"), F.sum("profit").alias("profit"), F.avg("margin_pct").alias("margin_pct")
    )


def summary_breakdowns(fact: DataFrame) -> DataFrame:
    """Revenue and profit by month; revenue and mean margin by region, category and segment."""
    return _breakdowns(dimension_sums(fact, BREAKDOWNS))


def _breakdowns(sums: DataFrame) -> DataFrame:
    is_month = F.col("dimension") == "month"
    return sums.where(F.col("dimension").isin(BREAKDOWNS)).select(
        F.col("dimension").alias("breakdown"),
        "key",
        "revenue",
        F.when(is_month, F.col("profit")).alias("profit"),
        F.when(~is_month, F.col("margin_pct")).alias("margin_pct"),
    )


def _breakdown_key(name: str) -> F.Column:
    return M.order_month() if name == "month" else F.col(name)


SUMMARY_BREAKDOWNS_SQL = f"""
WITH f AS (SELECT *, CASE WHEN sales = 0 THEN 0.0 ELSE profit / sales * 100 END AS m
           FROM ({FACT_LINES_SQL}))
SELECT 'month' AS breakdown, strftime(order_date, '%Y-%m') AS key, sum(sales) AS revenue, sum(profit) AS profit,
       CAST(NULL AS DOUBLE) AS margin_pct FROM f GROUP BY 2
UNION ALL SELECT 'region', region, sum(sales), NULL, avg(m) FROM f GROUP BY 2
UNION ALL SELECT 'category', category, sum(sales), NULL, avg(m) FROM f GROUP BY 2
UNION ALL SELECT 'segment', segment, sum(sales), NULL, avg(m) FROM f GROUP BY 2
"""


def revenue_leaders(fact: DataFrame) -> DataFrame:
    """Top region, category, segment, state and product name by revenue; a tie goes to the smallest key."""
    return _leaders(dimension_sums(fact, [c for _, c in LEADER_DIMENSIONS]))


def _leaders(sums: DataFrame) -> DataFrame:
    known = sums.where(F.col("key").isNotNull() & F.col("revenue").isNotNull())
    first = F.struct((-F.col("revenue")).alias("neg"), F.col("key"))
    return known.agg(
        *[F.min_by(F.when(F.col("dimension") == c, F.col("key")), F.when(F.col("dimension") == c, first)).alias(out) for out, c in LEADER_DIMENSIONS]
    )


def _duck_leader(col: str) -> str:
    return (
        f"(SELECT {col} FROM (SELECT {col}, sum(sales) AS r FROM f WHERE {col} IS NOT NULL GROUP BY 1) "
        f"WHERE r IS NOT NULL ORDER BY r DESC, {col} ASC LIMIT 1)"
    )


REVENUE_LEADERS_SQL = f"""
WITH f AS ({FACT_LINES_SQL})
SELECT {_duck_leader('region')} AS top_region, {_duck_leader('category')} AS top_category,
       {_duck_leader('segment')} AS top_segment, {_duck_leader('state')} AS top_state,
       {_duck_leader('product_name')} AS top_product
"""


def worst_margin_category(fact: DataFrame) -> DataFrame:
    """The category with the lowest mean line margin; a tie goes to the smallest name."""
    return _worst_category(dimension_sums(fact, ["category"]))


def _worst_category(sums: DataFrame) -> DataFrame:
    known = sums.where("dimension = 'category' and key is not null and margin_pct is not null")
    return known.agg(F.min_by("key", F.struct("margin_pct", "key")).alias("worst_margin_category"))


WORST_MARGIN_CATEGORY_SQL = f"""
WITH f AS ({FACT_LINES_SQL}),
g AS (SELECT category, avg(CASE WHEN sales = 0 THEN 0.0 ELSE profit / sales * 100 END) AS m
      FROM f WHERE category IS NOT NULL GROUP BY 1)
SELECT (SELECT category FROM g WHERE m IS NOT NULL ORDER BY m ASC, category ASC LIMIT 1) AS worst_margin_category
"""


def exec_summary(fact: DataFrame) -> DataFrame:
    """The executive summary as one nested row: totals, date range, leaders, the
    worst-margin category, mean shipping days and four breakdown arrays.

    One pass over the lines gives the totals and distinct counts, another the sums by
    dimension that leaders, worst category and arrays derive from.
    """
    sums = materialize(dimension_sums(fact, [*BREAKDOWNS, "state", "product_name"]))
    totals = summary_totals(fact)
    leaders = _leaders(sums).select(F.struct(*[out for out, _ in LEADER_DIMENSIONS]).alias("l")).scalar()
    worst = _worst_category(sums).scalar()
    parts = _breakdowns(sums)

    def array_of(name: str, label: str, value: str) -> F.Column:
        entry = F.struct(F.col("key").alias(label), F.col("revenue"), F.col(value).alias(value))
        picked = F.collect_list(F.when(F.col("breakdown") == name, entry))
        return F.sort_array(picked).alias(f"revenue_by_{name}")

    arrays = parts.agg(
        F.struct(
            array_of("month", "month", "profit"),
            array_of("region", "region", "margin_pct"),
            array_of("category", "category", "margin_pct"),
            array_of("segment", "segment", "margin_pct"),
        ).alias("a")
    ).scalar()

    return totals.select(
        "total_revenue",
        "total_profit",
        "overall_margin_pct",
        "total_orders",
        "total_customers",
        "total_products",
        F.struct(F.col("date_start").alias("start"), F.col("date_end").alias("end")).alias("date_range"),
        *[leaders[out].alias(out) for out, _ in LEADER_DIMENSIONS],
        worst.alias("worst_margin_category"),
        "avg_ship_days",
        *[arrays[f"revenue_by_{b}"].alias(f"revenue_by_{b}") for b in BREAKDOWNS],
    )
