"""All dashboard panels for every saved view, as one long table.

Rows: ``filter_id``, ``panel``, ``key``, ``key2``, ``metric``, ``value``.  Panels:
KPIs against the prior year, the overview counts, the monthly trend, revenue by
region (key2 = tier), category share, segment revenue, revenue by year and region
with its growth over the year before, revenue by state (key2 = code), the top and
bottom sub-categories, the best customers, the discount-margin line, ship modes and,
with a null view, what holds for all lines: quality totals and checks and the first
flagged lines.

Lines are added up by the views they are in (see ``slicing``) before they are repeated for each
view, so the work doesn't grow with lines times views.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import measures as M
from orderlens.operators import quality, slicing
from orderlens.session import materialize

PANEL_COLUMNS = ["filter_id", "panel", "key", "key2", "metric", "value"]
TOP_K = 10


def _melt(df: DataFrame, panel: str, metrics: list[str], key: Column | None = None, key2: Column | None = None) -> DataFrame:
    """Wide per-view rows -> long (metric, value) rows of one panel."""
    null = F.lit(None).cast("string")
    base = df.select(
        F.col("filter_id").cast("bigint").alias("filter_id"),
        F.lit(panel).alias("panel"),
        (key if key is not None else null).cast("string").alias("key"),
        (key2 if key2 is not None else null).cast("string").alias("key2"),
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    return base.unpivot(["filter_id", "panel", "key", "key2"], metrics, "metric", "value")


def dashboard_slice_panels(fact: DataFrame, filter_sets: DataFrame, raw: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Every panel of the dashboard for every saved view (quality panels once, with a null view).

    One pass over the lines gives the sums of all panels, and another one the distinct orders.
    """
    views = slicing.view_bits(filter_sets, with_prior=True)
    sums = slicing.sums_in_views(fact, views, list(slicing.PANEL_KEYS))
    sums = materialize(slicing.with_orders(sums, slicing.orders_in_views(fact, views, ["all", "month", "ship_mode"])))
    now = sums.where(F.col("side") == slicing.CUR)
    of = lambda panel: now.where(F.col("panel") == panel).withColumns({"revenue": F.col("sales"), "avg_margin_pct": slicing.mean_margin()})
    key, key2 = F.col("key"), F.col("key2")

    kpis = slicing.kpis(sums, filter_sets)
    overview = slicing.overview(sums, fact, filter_sets).withColumn("is_empty", F.col("is_empty").cast("int"))
    region = slicing.region_revenue(sums)
    parts = [
        _melt(kpis, "kpi", [c for c in kpis.columns if c != "filter_id"]),
        _melt(overview, "overview", ["total_lines", "total_customers", "slice_lines", "slice_months", "is_empty"]),
        _melt(slicing.monthly_trend(sums), "monthly_trend", ["revenue", "profit", "orders", "margin_pct"], key=F.col("order_month")),
        _melt(region, "region", ["revenue", "avg_margin_pct"], key=F.col("region"), key2=F.col("tier")),
        _melt(of("segment"), "segment", ["revenue"], key=key),
    ]

    total = F.sum("revenue").over(Window.partitionBy("filter_id"))
    parts.append(_melt(of("category").withColumn("share_pct", M.ratio_pct("revenue", total)), "category_share", ["revenue", "share_pct"], key=key))

    before = F.lag("revenue").over(Window.partitionBy("filter_id", "key2").orderBy("key"))
    growth = M.abs_change_pct("revenue", F.when(key.isNotNull(), before))
    parts.append(_melt(of("region_year").withColumn("growth_pct", growth), "region_year", ["revenue", "growth_pct"], key=key, key2=key2))

    by_state = of("state").join(state_codes, key == F.col("state_name"), "left")
    parts.append(_melt(by_state, "state", ["revenue", "avg_margin_pct"], key=key, key2=F.col("state_code")))

    customers = slicing.slice_top_customers(fact, filter_sets, TOP_K)
    parts.append(_melt(customers, "top_customers", ["revenue"], key=F.col("customer_name"), key2=F.col("segment")))

    shipping = F.try_divide(F.col("ship_days_sum").cast("double"), F.col("ship_days_n").cast("double"))
    modes = of("ship_mode").withColumns({"order_count": F.col("orders"), "avg_ship_days": shipping})
    parts.append(_melt(modes, "ship_mode", ["order_count", "avg_ship_days"], key=key))

    n, sx, sy = F.col("fit_n"), F.col("sx"), F.col("sy")
    slope = F.when(F.col("x_min") < F.col("x_max"), F.try_divide(n * F.col("sxy") - sx * sy, n * F.col("sxx") - sx * sx))
    fit = of("all").withColumns({"slope": slope, "n_points": n})
    at_centre = F.try_divide(sy - F.col("slope") * sx, n)
    fit = fit.withColumn("intercept", at_centre - F.col("slope") * slicing.DISCOUNT_CENTRE)
    parts.append(_melt(fit, "discount_margin_fit", ["slope", "intercept", "n_points"]))

    for panel, by, order in (("top_subcategories", "revenue", F.desc), ("bottom_subcategories", "avg_margin_pct", F.asc)):
        place = F.row_number().over(Window.partitionBy("filter_id").orderBy(order(by), F.asc_nulls_last("key"), F.asc_nulls_last("key2")))
        first = of("sub_category").where(F.col(by).isNotNull()).withColumn("place", place).where(F.col("place") <= TOP_K)
        parts.append(_melt(first, panel, ["revenue", "profit", "units", "avg_margin_pct"], key=key, key2=key2))

    q = quality.quality_totals(raw).withColumn("filter_id", F.lit(None).cast("bigint"))
    parts.append(_melt(q, "quality", ["rows_loaded", "rule_hits", "flagged_rows", "clean_rows"]))

    checks = quality.quality_report(raw).withColumn("filter_id", F.lit(None).cast("bigint"))
    parts.append(_melt(checks, "quality_check", ["count"], key=F.col("check"), key2=F.col("severity")))
    flagged = quality.flagged_sample(fact).withColumn("filter_id", F.lit(None).cast("bigint"))
    parts.append(_melt(flagged, "flagged_sample", ["sales", "profit", "discount", "quantity"], key=F.col("row_id"), key2=F.col("order_id")))

    return reduce(DataFrame.unionByName, [p.select(*PANEL_COLUMNS) for p in parts])
