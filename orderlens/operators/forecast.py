"""Monthly revenue forecast per region and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months forecast, and tested on the latest months before.
HORIZON = 3


def month_number(date: str = "order_date") -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def revenue_forecast(fact: DataFrame) -> DataFrame:
    """Revenue of each series in the last three months and the next three, actual and forecast.

    A forecast is the mean of two estimates from the year before it starts: the series' revenue in
    the same month, and its monthly average times how that month compared with the average over
    all series.  The first knows the series' own season, the second evens out its noise.  The last
    three months are forecast from earlier lines only, which shows how well the method does.
    """
    lines = fact.where("order_date is not null and region is not null and category is not null")
    monthly = lines.groupBy("region", "category", month_number().alias("month")).agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("revenue"))
    by_month = lambda rows: F.map_from_entries(F.collect_list(F.struct("month", "revenue")))
    # One entry per calendar month, so both maps are small however many lines there are.
    series = monthly.groupBy("region", "category").agg(by_month(monthly).alias("own"))
    total = monthly.groupBy("month").agg(F.sum("revenue").alias("revenue")).agg(by_month(monthly).alias("every"), F.max("month").alias("latest"))
    steps = F.explode(F.sequence(F.lit(1 - HORIZON), F.lit(HORIZON))).alias("step")
    rows = series.select("region", "category", "own", total.select("every").scalar().alias("every"), total.select("latest").scalar().alias("latest"), steps)
    month = F.col("latest") + F.col("step")
    start = F.col("latest") + F.when(F.col("step") > 0, 1).otherwise(1 - HORIZON)

    def revenue(of: str, n: Column) -> Column:
        return F.coalesce(F.try_element_at(F.col(of), n), F.lit(0.0))

    def average(of: str) -> Column:
        return F.aggregate(F.sequence(start - 12, start - 1), F.lit(0.0), lambda sum_, n: sum_ + revenue(of, n)) / 12

    season = F.coalesce(F.try_divide(revenue("every", month - 12), average("every")), F.lit(1.0))
    return rows.select(
        "region",
        "category",
        F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1).alias("order_month"),
        F.when(F.col("step") <= 0, revenue("own", month)).alias("actual_revenue"),
        ((revenue("own", month - 12) + average("own") * season) / 2).alias("forecast_revenue"),
    )
