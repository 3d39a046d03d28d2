"""Whether customers come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.lines import FACT_LINES_SQL
from orderlens.session import stored

#: Days ahead that the chance of another order is about.
AHEAD = 90
#: Days whose orders tell how eager a customer is, and the number of order days from which more make no difference.
REMEMBERED, MOST_ORDER_DAYS = 1095, 12
#: The year before that customers are compared with; whole weeks, so that weekdays agree.
YEAR = 364
#: How many average customers are added to each group, so that small groups stay near the average.
PRIOR_CUSTOMERS = 20


def customer_retention(fact: DataFrame) -> DataFrame:
    """Per quarter of first orders and later quarter: customers who order again, their share and revenue.

    Lines are first reduced to one row per customer and quarter, so the window over a customer holds
    no more rows than there are quarters.
    """
    quarter = (F.year("order_date") * 4 + F.quarter("order_date") - 1).alias("quarter")
    active = fact.where("customer_id is not null and order_date is not null").groupBy("customer_id", quarter).agg(F.sum("sales").alias("revenue"))
    active = active.withColumn("cohort", F.min("quarter").over(Window.partitionBy("customer_id")))
    followed = active.groupBy("cohort", (F.col("quarter") - F.col("cohort")).alias("quarters_later")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    # All of a cohort's customers are active in its first quarter.
    followed = followed.withColumn("customers", F.max("active_customers").over(Window.partitionBy("cohort")))
    return followed.select(
        F.format_string("Q%d %d", F.col("cohort") % 4 + 1, F.floor(F.col("cohort") / 4)).alias("cohort_quarter"),
        "quarters_later",
        "customers",
        "active_customers",
        (F.col("active_customers") / F.col("customers") * 100.0).alias("retention_pct"),
        "revenue",
    )


CUSTOMER_RETENTION_SQL = f"""
WITH f AS (SELECT *, date_trunc('quarter', order_date) AS q FROM ({FACT_LINES_SQL}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(q) AS cohort FROM f GROUP BY 1),
n AS (SELECT cohort, count(*) AS customers FROM c GROUP BY 1)
SELECT 'Q' || quarter(cohort) || ' ' || year(cohort), CAST(date_diff('quarter', cohort, q) AS INTEGER), any_value(customers),
       count(DISTINCT customer_id), count(DISTINCT customer_id) * 100.0::DOUBLE / any_value(customers), sum(sales)
FROM f JOIN c USING (customer_id) JOIN n USING (cohort) GROUP BY cohort, q
"""


def customer_reorder_odds(fact: DataFrame) -> DataFrame:
    """Each customer's chance of ordering within 90 days, from the last order date on and, as a backtest, 90 days earlier.

    The chance is the share of customers with as many order days in three years who ordered again a year before, in
    the same season.  Nothing after the day from which a stage looks ahead enters its chances.  Where the data don't
    reach back far enough for such a comparison, the chance is 0.5.
    """
    dated = fact.where("customer_id is not null and order_date is not null")
    last = dated.agg(F.max("order_date")).scalar()
    day = F.col("order_date")

    def as_of(days_ago: int) -> Column:
        """What is known of a customer on a day, and whether they order soon after."""
        today = F.date_sub(last, days_ago)
        order_days = F.count_if((day <= today) & (day > F.date_sub(today, REMEMBERED)))
        return F.struct(
            (F.min(day) <= today).alias("known"),
            F.least(order_days, F.lit(MOST_ORDER_DAYS)).cast("int").alias("order_days"),
            F.coalesce(F.bool_or((day > today) & (day <= F.date_add(today, AHEAD))), F.lit(False)).alias("again"),
        )

    stages = {"forecast": 0, "backtest": AHEAD}
    found = dated.select("customer_id", "order_date").distinct().groupBy("customer_id").agg(
        *[as_of(ago).alias(stage) for stage, ago in stages.items()], *[as_of(ago + YEAR).alias(f"{stage}_before") for stage, ago in stages.items()]
    )
    found = stored(found, "customer_orders")

    def by_stage(suffix: str) -> DataFrame:
        rows = [F.struct(F.lit(stage).alias("stage"), F.col(stage + suffix).alias("s")) for stage in stages]
        return found.select("customer_id", F.inline(F.array(*rows))).select("customer_id", "stage", "s.*").where("known")

    groups = found.sparkSession.createDataFrame([(s, n) for s in stages for n in range(MOST_ORDER_DAYS + 1)], "stage string, order_days int")
    before = by_stage("_before").groupBy("stage", "order_days").agg(F.count(F.lit(1)).alias("seen"), F.count_if("again").alias("returned"))
    groups = groups.join(before, ["stage", "order_days"], "left").fillna(0, ["seen", "returned"])
    stage = Window.partitionBy("stage")
    average = F.coalesce(F.try_divide(F.sum("returned").over(stage), F.sum("seen").over(stage)), F.lit(0.5))
    chance = (F.col("returned") + average * PRIOR_CUSTOMERS) / (F.col("seen") + PRIOR_CUSTOMERS)
    groups = groups.select("stage", "order_days", chance.alias("chance"))
    return by_stage("").join(groups, ["stage", "order_days"]).select(
        "customer_id", "stage", "chance", F.when(F.col("stage") == "backtest", F.col("again")).alias("ordered_again")
    )
