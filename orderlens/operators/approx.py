"""Approximate aggregates for cluster-scale inputs.

* ``sales_p75_approx``: a Greenwald-Khanna style sketch (``percentile_approx``)
  instead of the exact percentile, whose buffer holds every distinct value.
* ``monthly_customers_approx``: one HyperLogLog sketch per month.
* ``top_products_approx``: products holding at least a given share of revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import order_month

# Rank error of the quantile sketch is about 1 / ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000
# Logarithm of the buckets of a distinct-count sketch; 14 gives an error below 1%.
DISTINCT_BUCKETS = 14
HEAVY_HITTER_SHARE = 0.01


def sales_p75_approx(raw: DataFrame, q: float = 0.75, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """A sales value from the data whose rank is within about 1/accuracy of q, and the
    number of lines strictly above it."""
    v = raw.agg(F.percentile_approx("sales", q, accuracy).alias("v")).scalar()
    return raw.agg(F.count_if(F.col("sales") > v).alias("high_value_lines")).select(
        v.cast("double").alias("p75_sales"), "high_value_lines"
    )


def monthly_customers_approx(raw: DataFrame, log2_buckets: int = DISTINCT_BUCKETS) -> DataFrame:
    """Estimated distinct customers per ``yyyy-MM`` month, from one mergeable sketch per month.

    A sketch holds the hashes themselves while they are few, so small counts are exact.
    """
    sketch = F.hll_sketch_agg("customer_id", F.lit(log2_buckets))
    estimated = raw.groupBy(order_month().alias("order_month")).agg(F.hll_sketch_estimate(sketch).alias("approx_customers"))
    return estimated.withColumn("approx_customers", F.coalesce("approx_customers", F.lit(0)).cast("bigint"))


def top_products_approx(raw: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products whose revenue is at least ``share`` of all revenue.

    Revenue per product is a partial aggregate (one row per product per task before
    the shuffle), and the total is a one-value scalar subquery, so the heavy hitters
    come out exact at the cost of one aggregation.
    """
    total = raw.agg(F.sum("sales").alias("t")).scalar()
    per_product = (
        raw.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("sales").alias("revenue"))
    )
    return per_product.where(F.col("revenue") >= F.lit(share) * total).select(
        "product_id", "revenue", (F.col("revenue") / total * 100.0).alias("share_pct")
    )
