"""How products sell together, and what moves their revenue from year to year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import clean_label
from orderlens.operators.enrich import FACT_SALES_SQL
from orderlens.operators.lines import FACT_LINES_SQL
from orderlens.session import stored

#: Orders that must contain two products before the pair is reported.
MIN_ORDERS = 3


def bought_together(fact: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders contain, with their lift.

    Each order is brought together once, as the sorted set of its products.  One count over these sets then
    gives the orders of each pair, of each product (paired with itself) and of all (a pair of nulls).
    A product in very many orders only adds to counts that are formed before the shuffle.
    """
    bought = fact.where("order_id is not null and product_id is not null")
    orders = bought.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    # One product at a time, so that a very long order never holds all its pairs at once.
    first = orders.select("products", F.posexplode("products").alias("place", "product_a"))
    pairs = first.select("product_a", F.explode(F.expr("slice(products, place + 1, size(products))")).alias("product_b"))
    every = orders.select(F.lit(None).cast("string").alias("product_a"), F.lit(None).cast("string").alias("product_b"))
    counted = pairs.unionByName(every).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(counted.where((F.col("n") >= min_orders) | F.col("product_a").eqNullSafe(F.col("product_b"))), "products_together")

    single = counted.where("product_a = product_b")
    total = counted.where("product_a is null").select("n").scalar()
    return (
        counted.where("product_a < product_b")
        .withColumnRenamed("n", "orders_together")
        .join(single.select("product_a", F.col("n").alias("orders_a")), "product_a")
        .join(single.select("product_b", F.col("n").alias("orders_b")), "product_b")
        .withColumn("lift", F.col("orders_together") * total.cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b")))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", "lift")
    )


BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (SELECT DISTINCT order_id, product_id FROM ({FACT_LINES_SQL}) WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2 HAVING count(*) >= {MIN_ORDERS}
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM bought)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
"""


def revenue_bridge(fact: DataFrame) -> DataFrame:
    """Each category's change in revenue against the year before, split into its causes.

    Products sold in both years give a volume effect (more or fewer units at the old price) and a price effect
    (the rest, discounts included), or an ``other`` effect where units don't add up to more than 0; then there are new
    and dropped products.  The five effects add up to the change.
    """
    counted = fact.where("category is not null and product_id is not null and order_date is not null and sales is not null and quantity is not null")
    yearly = counted.groupBy("category", "product_id", F.year("order_date").alias("order_year")).agg(
        F.sum("sales").alias("r"), F.sum("quantity").alias("q")
    )
    # A year's sales are read twice: as its own and as those before the next year.
    none = F.lit(None)
    own = F.struct("order_year", "r", "q", none.cast("double").alias("r0"), none.cast("long").alias("q0"))
    before = F.struct(
        (F.col("order_year") + 1).alias("order_year"), none.cast("double").alias("r"), none.cast("long").alias("q"),
        F.col("r").alias("r0"), F.col("q").alias("q0"),
    )
    sides = yearly.select(clean_label("category").alias("category"), "product_id", F.inline(F.array(own, before)))
    products = sides.groupBy("category", "product_id", "order_year").agg(*[F.sum(c).alias(c) for c in ("r", "q", "r0", "q0")])

    r, q, r0, q0 = (F.col(c) for c in ("r", "q", "r0", "q0"))
    both = r.isNotNull() & r0.isNotNull()
    by_units = both & (q > 0) & (q0 > 0)
    at_old_price = q * F.try_divide(r0, q0)

    def effect(applies: Column, amount: Column) -> Column:
        return F.sum(F.when(applies, amount).otherwise(0.0))

    return (
        products.groupBy("category", "order_year")
        .agg(
            F.sum("r0").alias("prior_revenue"),
            F.sum("r").alias("revenue"),
            effect(by_units, at_old_price - r0).alias("volume_effect"),
            effect(by_units, r - at_old_price).alias("price_effect"),
            effect(both & ~by_units, r - r0).alias("other_effect"),
            effect(r0.isNull(), r).alias("new_effect"),
            effect(r.isNull(), -r0).alias("dropped_effect"),
        )
        .where("revenue is not null and prior_revenue is not null")
    )


REVENUE_BRIDGE_SQL = f"""
WITH y AS (
  SELECT category_clean AS category, product_id, order_year, sum(sales) AS r, sum(quantity) AS q FROM ({FACT_SALES_SQL})
  WHERE category_clean IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND sales IS NOT NULL AND quantity IS NOT NULL
  GROUP BY ALL
),
p AS (
  SELECT coalesce(a.category, b.category) AS category, coalesce(a.order_year, b.order_year + 1) AS order_year, a.r, a.q, b.r AS r0, b.q AS q0
  FROM y a FULL JOIN y b ON a.category = b.category AND a.product_id = b.product_id AND a.order_year = b.order_year + 1
)
SELECT category, CAST(order_year AS INTEGER), sum(r0), sum(r),
       coalesce(sum((q - q0) * r0 / q0) FILTER (q > 0 AND q0 > 0), 0),
       coalesce(sum(r - q * r0 / q0) FILTER (q > 0 AND q0 > 0), 0),
       coalesce(sum(r - r0) FILTER (NOT (q > 0 AND q0 > 0)), 0),
       coalesce(sum(r) FILTER (r0 IS NULL), 0), coalesce(-sum(r0) FILTER (r IS NULL), 0)
FROM p GROUP BY 1, 2 HAVING count(r) > 0 AND count(r0) > 0
"""
