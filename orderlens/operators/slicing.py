"""Saved dashboard views ("slices") and the per-view panels.

A saved view holds up to five lists (years, regions, categories, segments, ship
modes); a line is in the view when, for every non-empty list, its value equals an
element exactly.  Null or empty lists do not restrict; a null line value matches
no element.

Every view has a *bit*, and so has every view a year earlier.  The bits of a line say which views it is
in: each of its five filter values allows some of them, and a line is in those that all five allow.
Lines are added up by their bits, as most lines share theirs with many others, and only the sums are
repeated for each view.  An order is in the views of any of its lines, so its bits are theirs combined with OR,
and distinct orders of a view are counted without repeating an order for each view.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import measures as M
from orderlens.operators.lines import FACT_LINES_SQL
from orderlens.schema import FILTER_DIMENSIONS

CUR, PRIOR = "cur", "prior"
#: Bits in one column; the sign is left out.
WORD = 63
#: Discounts in percent are taken from here when their sums are formed, which keeps these small.
DISCOUNT_CENTRE = 20.0
#: Customers with the highest revenue from which each view's least revenue of a leader is learned.
FIRST_CUSTOMERS = 1_000


# ---------------------------------------------------------------- single view


def view_predicate(view: dict) -> Column:
    """Column predicate of one saved view given as a mapping of list name -> values."""
    pred = F.lit(True)
    for list_col, line_col in FILTER_DIMENSIONS:
        listed = view.get(list_col)
        if not listed:
            continue
        values = [v for v in listed if v is not None]
        member = F.coalesce(F.col(line_col).isin(values), F.lit(False)) if values else F.lit(False)
        pred = pred & member
    return pred


def load_view(filter_sets: DataFrame, filter_id: int) -> dict | None:
    """Read one saved view's lists to the driver (one small row), or None if absent."""
    rows = (
        filter_sets.where(F.col("filter_id") == filter_id)
        .select(*[c for c, _ in FILTER_DIMENSIONS])
        .limit(1)
        .collect()
    )
    return rows[0].asDict() if rows else None


def slice_filter(fact: DataFrame, filter_sets: DataFrame, filter_id: int = 1) -> DataFrame:
    """The lines of one saved view, with their filter values."""
    view = load_view(filter_sets, filter_id)
    lines = fact.withColumn("order_year", F.year("order_date"))
    pred = view_predicate(view) if view is not None else F.lit(False)
    return lines.where(pred).select("row_id", "order_year", "region", "category", "segment", "ship_mode")


# ---------------------------------------------------------------- views as bits


@dataclass
class ViewBits:
    """Which saved views a line is in, as bits of a few whole-number columns."""

    #: (filter_id, side) of each bit.
    views: list[tuple[int, str]]
    #: For each filter column the values that views list, and the bits that each allows; first those that any value has.
    allowed: dict[str, tuple[list, list[int]]]

    @property
    def names(self) -> list[str]:
        return [f"_bits{n}" for n in range((len(self.views) + WORD - 1) // WORD or 1)]

    def add_to(self, lines: DataFrame) -> DataFrame:
        """Lines with their bits."""
        places = {c: F.coalesce(F.array_position(F.lit(values), F.col(c)), F.lit(0)) if values else F.lit(0) for c, (values, _) in self.allowed.items()}
        lines = lines.withColumns({f"_at_{c}": place.cast("int") + 1 for c, place in places.items()})

        def word(n: int) -> Column:
            parts = []
            for c, (_, bits) in self.allowed.items():
                own = ", ".join(f"{b >> n * WORD & (1 << WORD) - 1}L" for b in bits)
                parts.append(F.expr(f"element_at(array({own}), _at_{c})"))
            return reduce(Column.bitwiseAND, parts)

        return lines.withColumns({name: word(n) for n, name in enumerate(self.names)}).drop(*(f"_at_{c}" for c in self.allowed))

    def per_view(self, sums: DataFrame, least: dict[int, float] | None = None) -> DataFrame:
        """Repeat each row for the views of its bits, as ``filter_id`` and ``side``.

        With ``least``, a row is left out of the views for which its ``_bound`` is below the value given there.
        """
        known = least or {}
        listed = ", ".join(
            f"named_struct('filter_id', {view}L, 'side', '{side}', 'word', {n // WORD + 1}, 'bit', {1 << n % WORD}L, 'least', {known.get(view, -1.0)!r}D)"
            for n, (view, side) in enumerate(self.views)
        )
        if not listed:
            return sums.where("false").withColumns({"filter_id": F.lit(0).cast("long"), "side": F.lit(CUR)}).drop(*self.names)
        reached = "v.least <= _bound AND " if known else ""
        own = f"filter(array({listed}), v -> {reached}element_at(array({', '.join(self.names)}), v.word) & v.bit != 0)"
        return sums.withColumn("_view", F.explode(F.expr(own))).withColumns(
            {"filter_id": F.col("_view.filter_id"), "side": F.col("_view.side")}).drop("_view", *self.names)


def view_bits(filter_sets: DataFrame, with_prior: bool = False) -> ViewBits:
    """Give each saved view a bit, and another one for the same view with all its years one less.

    The views are read to the driver; people save them, so there are few.
    """
    rows = filter_sets.select("filter_id", *(c for c, _ in FILTER_DIMENSIONS)).distinct().orderBy("filter_id").collect()
    sides = [(row, side) for row in rows for side in ((CUR, PRIOR) if with_prior else (CUR,))]
    allowed = {}
    for list_col, line_col in FILTER_DIMENSIONS:
        always, by_value = 0, {}
        for n, (row, side) in enumerate(sides):
            if not row[list_col]:
                always |= 1 << n
            for value in {v for v in row[list_col] or () if v is not None}:
                if list_col == "years" and side == PRIOR:
                    value -= 1
                by_value[value] = by_value.get(value, 0) | 1 << n
        allowed[line_col] = list(by_value), [always, *(always | bits for bits in by_value.values())]
    return ViewBits([(row.filter_id, side) for row, side in sides], allowed)


def _null() -> Column:
    return F.lit(None).cast("string")


#: What the sums within views are grouped by: up to two keys of each panel.
PANEL_KEYS = {
    "all": lambda: (_null(), _null()),
    "month": lambda: (M.order_month(), _null()),
    "region": lambda: (F.col("region"), _null()),
    "category": lambda: (F.col("category"), _null()),
    "segment": lambda: (F.col("segment"), _null()),
    "region_year": lambda: (F.col("order_year").cast("string"), F.col("region")),
    "state": lambda: (F.col("state"), _null()),
    "ship_mode": lambda: (F.col("ship_mode"), _null()),
    "sub_category": lambda: (F.col("category"), F.col("sub_category")),
}


def _keyed(fact: DataFrame, views: ViewBits, panels: list[str], *columns: str) -> DataFrame:
    """Lines with their bits, once for each panel with its keys."""
    lines = views.add_to(fact.withColumn("order_year", F.year("order_date")))
    keys = [F.struct(F.lit(p).alias("panel"), *(k.alias(n) for k, n in zip(PANEL_KEYS[p](), ("key", "key2")))) for p in panels]
    return lines.select(F.inline(F.array(*keys)), *views.names, *columns)


def sums_in_views(fact: DataFrame, views: ViewBits, panels: list[str]) -> DataFrame:
    """Sums and counts of the lines of each view by the keys of ``panels``, from one pass over the lines.

    Columns: filter_id, side, panel, key, key2 and the measures.  What isn't used later is never computed.
    """
    measured = fact.withColumns({"margin_pct": M.line_margin(), "ship_days": M.ship_days(), "x": F.col("discount") * 100.0 - DISCOUNT_CENTRE})
    lines = _keyed(measured, views, panels, "sales", "profit", "quantity", "margin_pct", "ship_days", "x")
    point = F.col("x").isNotNull() & F.col("margin_pct").isNotNull()
    x, y = F.when(point, F.col("x")), F.when(point, F.col("margin_pct"))
    added = {
        "lines": F.count("*"), "sales": F.sum("sales"), "profit": F.sum("profit"), "units": F.sum("quantity"),
        "margin_sum": F.sum("margin_pct"), "margin_n": F.count("margin_pct"), "ship_days_sum": F.sum("ship_days"), "ship_days_n": F.count("ship_days"),
        "fit_n": F.count(x), "sx": F.sum(x), "sy": F.sum(y), "sxy": F.sum(x * y), "sxx": F.sum(x * x),
    }
    ends = {"x_min": F.min(x), "x_max": F.max(x)}
    sums = lines.groupBy("panel", "key", "key2", *views.names).agg(*(c.alias(n) for n, c in (added | ends).items()))
    return views.per_view(sums).groupBy("filter_id", "side", "panel", "key", "key2").agg(
        *(F.sum(n).alias(n) for n in added), F.min("x_min").alias("x_min"), F.max("x_max").alias("x_max"))


def orders_in_views(fact: DataFrame, views: ViewBits, panels: list[str]) -> DataFrame:
    """Distinct non-null orders of each view by the keys of ``panels``: filter_id, side, panel, key and orders."""
    lines = _keyed(fact.where("order_id is not null"), views, panels, "order_id")
    orders = lines.groupBy("panel", "key", "order_id").agg(*(F.bit_or(n).alias(n) for n in views.names))
    counts = orders.groupBy("panel", "key", *views.names).agg(F.count("*").alias("orders"))
    return views.per_view(counts).groupBy("filter_id", "side", "panel", "key").agg(F.sum("orders").alias("orders"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def with_orders(sums: DataFrame, orders: DataFrame) -> DataFrame:
    """Sums of a panel with the number of distinct orders beside them."""
    joined = null_safe_join(sums, orders, ["filter_id", "side", "panel", "key"])
    return joined.withColumn("orders", F.coalesce("orders", F.lit(0)).cast("bigint"))


def mean_margin() -> Column:
    return F.try_divide(F.col("margin_sum"), F.col("margin_n").cast("double"))


# ---------------------------------------------------------------- panels for every view


def slice_region_revenue(fact: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Revenue, mean margin and tier per (view, region) with at least one line."""
    return region_revenue(sums_in_views(fact, view_bits(filter_sets), ["region"]))


def region_revenue(sums: DataFrame) -> DataFrame:
    regions = sums.where("panel = 'region' and side = 'cur'")
    regions = regions.select("filter_id", F.col("key").alias("region"), F.col("sales").alias("revenue"), mean_margin().alias("avg_margin_pct"))
    return regions.withColumn("tier", M.mean_margin_tier("avg_margin_pct"))


def slice_monthly_trend(fact: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Revenue, profit, distinct orders and ratio margin per (view, month)."""
    views = view_bits(filter_sets)
    return monthly_trend(with_orders(sums_in_views(fact, views, ["month"]), orders_in_views(fact, views, ["month"])))


def monthly_trend(sums: DataFrame) -> DataFrame:
    return sums.where("panel = 'month' and side = 'cur'").select(
        "filter_id",
        F.col("key").alias("order_month"),
        F.col("sales").alias("revenue"),
        "profit",
        "orders",
        M.ratio_pct("profit", "sales").alias("margin_pct"),
    )


def slice_overview(fact: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Per saved view: all lines and customers, lines and months in the view, emptiness."""
    return overview(sums_in_views(fact, view_bits(filter_sets), ["month"]), fact, filter_sets)


def overview(sums: DataFrame, fact: DataFrame, filter_sets: DataFrame) -> DataFrame:
    months = sums.where("panel = 'month' and side = 'cur'")
    in_view = months.groupBy("filter_id").agg(F.sum("lines").alias("slice_lines"), F.count("key").alias("slice_months"))
    totals = fact.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("c"))
    out = filter_sets.select("filter_id").join(in_view, "filter_id", "left")
    slice_lines = F.coalesce("slice_lines", F.lit(0)).cast("bigint")
    return out.select(
        "filter_id",
        totals.select("n").scalar().cast("bigint").alias("total_lines"),
        totals.select("c").scalar().cast("bigint").alias("total_customers"),
        slice_lines.alias("slice_lines"),
        F.coalesce("slice_months", F.lit(0)).cast("bigint").alias("slice_months"),
        (slice_lines == 0).alias("is_empty"),
    )


def kpi_deltas(fact: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Five KPIs of every saved view against the same view one year earlier.

    Both come from the same pass over the lines; a line may count on both sides.
    """
    views = view_bits(filter_sets, with_prior=True)
    return kpis(with_orders(sums_in_views(fact, views, ["all"]), orders_in_views(fact, views, ["all"])), filter_sets)


def kpis(sums: DataFrame, filter_sets: DataFrame) -> DataFrame:
    def side(name: str, col: str) -> Column:
        return F.max(F.when(F.col("side") == name, F.col(col)))

    columns = {"revenue": "sales", "profit": "profit", "orders": "orders", "sd_sum": "ship_days_sum", "sd_n": "ship_days_n"}
    wide = sums.where("panel = 'all'").groupBy("filter_id").agg(
        *[side(s, c).alias(f"{s}_{name}") for s in (CUR, PRIOR) for name, c in columns.items()]
    )
    base = filter_sets.select("filter_id").join(wide, "filter_id", "left")
    cur_rev = F.coalesce("cur_revenue", F.lit(0.0))
    pri_rev = F.coalesce("prior_revenue", F.lit(0.0))
    cur_prof = F.coalesce("cur_profit", F.lit(0.0))
    pri_prof = F.coalesce("prior_profit", F.lit(0.0))
    cur_ord = F.coalesce("cur_orders", F.lit(0)).cast("bigint")
    pri_ord = F.coalesce("prior_orders", F.lit(0)).cast("bigint")
    cur_sd = F.try_divide(F.col("cur_sd_sum").cast("double"), F.col("cur_sd_n").cast("double"))
    pri_sd = F.try_divide(F.col("prior_sd_sum").cast("double"), F.col("prior_sd_n").cast("double"))
    cur_margin = F.when(cur_rev == 0, F.lit(0.0)).otherwise(F.try_divide(cur_prof, cur_rev) * 100.0)
    pri_margin = F.when(pri_rev > 0, F.try_divide(pri_prof, pri_rev) * 100.0)
    return base.select(
        "filter_id",
        cur_rev.alias("cur_revenue"),
        pri_rev.alias("prior_revenue"),
        M.change_pct(cur_rev, pri_rev).alias("revenue_delta_pct"),
        cur_prof.alias("cur_profit"),
        pri_prof.alias("prior_profit"),
        M.change_pct(cur_prof, pri_prof).alias("profit_delta_pct"),
        cur_margin.alias("cur_margin"),
        pri_margin.alias("prior_margin"),
        (cur_margin - pri_margin).alias("margin_delta_pts"),
        cur_ord.alias("cur_orders"),
        pri_ord.alias("prior_orders"),
        M.change_pct(cur_ord, pri_ord).alias("orders_delta_pct"),
        cur_sd.alias("cur_ship_days"),
        pri_sd.alias("prior_ship_days"),
        (cur_sd - pri_sd).alias("ship_days_delta"),
    )


def reachable(revenue: float) -> float:
    """A little less, as sums vary by rounding and what ties to four decimals may come first by name."""
    return revenue - 1e-3 - 1e-9 * abs(revenue)


def slice_top_customers(fact: DataFrame, filter_sets: DataFrame, k: int = 10) -> DataFrame:
    """The customers with the highest revenue within every saved view, by name and segment.

    Revenues that agree to four decimals tie and go by name, then segment.

    No customer has more revenue in a view than from all positive lines together.  The customers with the
    highest such bounds come first: the ``k``-th best of them in a view sets a revenue that others
    must be able to reach.  Only customers whose bound reaches it are looked at for that view.
    """
    views = view_bits(filter_sets)
    customer = ["customer_name", "segment"]
    lines = fact.where("customer_name is not null")
    bounds = lines.groupBy(*customer).agg(M.exact_sum(F.greatest("sales", F.lit(0.0))).alias("_bound")).where("_bound is not null")

    def in_views(chosen: DataFrame, least: dict[int, float]) -> DataFrame:
        own = chosen.select(F.col("customer_name").alias("_name"), F.col("segment").alias("_segment"), "_bound")
        same = (F.col("customer_name") == F.col("_name")) & F.col("segment").eqNullSafe(F.col("_segment"))
        sums = views.add_to(lines.withColumn("order_year", F.year("order_date"))).join(own, same)
        sums = sums.groupBy(*customer, "_bound", *views.names).agg(F.sum("sales").alias("sales"))
        return views.per_view(sums, least).groupBy("filter_id", *customer).agg(F.sum("sales").alias("revenue")).where("revenue is not null")

    order = Window.partitionBy("filter_id").orderBy(F.desc(F.round("revenue", 4)), "customer_name", F.asc_nulls_last("segment"))

    def best(totals: DataFrame) -> DataFrame:
        return totals.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)

    first = in_views(bounds.orderBy(F.desc("_bound"), *customer).limit(FIRST_CUSTOMERS), {})
    least = {r.filter_id: reachable(r.revenue) for r in best(first).where(F.col("place") == k).collect()}
    lowest = min(least.values()) if len(least) == len(views.views) and least else -1.0
    return best(in_views(bounds.where(F.col("_bound") >= lowest), least)).drop("place")


# ---------------------------------------------------------------- reference SQL



_IN_VIEW = " AND ".join(
    f"(v.{lc} IS NULL OR len(v.{lc}) = 0 OR coalesce(list_contains(v.{lc}, f.{col}), false))"
    for lc, col in FILTER_DIMENSIONS
)
_VIEW_LINES = f"""
f AS (SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, strftime(order_date, '%Y-%m') AS order_month,
             CASE WHEN sales = 0 THEN 0.0 ELSE profit / sales * 100 END AS m,
             date_diff('day', order_date, ship_date) AS sd
      FROM ({FACT_LINES_SQL})),
vl AS (SELECT v.filter_id, f.* FROM filter_sets v JOIN f ON {_IN_VIEW})
"""

SLICE_FILTER_SQL = f"""
WITH {_VIEW_LINES}
SELECT row_id, order_year, region, category, segment, ship_mode FROM vl WHERE filter_id = 1
"""

SLICE_REGION_REVENUE_SQL = f"""
WITH {_VIEW_LINES}
SELECT filter_id, region, sum(sales) AS revenue, avg(m) AS avg_margin_pct,
       CASE WHEN avg(m) < 0 THEN 'Loss' WHEN avg(m) < 10 THEN 'Low' WHEN avg(m) <= 20 THEN 'Medium' ELSE 'High' END AS tier
FROM vl GROUP BY 1, 2
"""

SLICE_MONTHLY_TREND_SQL = f"""
WITH {_VIEW_LINES}
SELECT filter_id, order_month, sum(sales) AS revenue, sum(profit) AS profit, count(DISTINCT order_id) AS orders,
       sum(profit) / nullif(sum(sales), 0) * 100 AS margin_pct
FROM vl GROUP BY 1, 2
"""

SLICE_OVERVIEW_SQL = f"""
WITH {_VIEW_LINES},
s AS (SELECT filter_id, count(*) AS n, count(DISTINCT order_month) AS months FROM vl GROUP BY 1)
SELECT v.filter_id, (SELECT count(*) FROM f) AS total_lines, (SELECT count(DISTINCT customer_id) FROM f) AS total_customers,
       coalesce(s.n, 0) AS slice_lines, coalesce(s.months, 0) AS slice_months, coalesce(s.n, 0) = 0 AS is_empty
FROM filter_sets v LEFT JOIN s USING (filter_id)
"""

_PRIOR_IN_VIEW = _IN_VIEW.replace(
    "coalesce(list_contains(v.years, f.order_year), false)",
    "coalesce(list_contains(list_transform(v.years, lambda y: y - 1), f.order_year), false)",
)

KPI_DELTAS_SQL = f"""
WITH {_VIEW_LINES},
pl AS (SELECT v.filter_id, f.* FROM filter_sets v JOIN f ON {_PRIOR_IN_VIEW}),
c AS (SELECT filter_id, coalesce(sum(sales), 0) AS rev, coalesce(sum(profit), 0) AS prof, count(DISTINCT order_id) AS ord,
             avg(sd) AS sd FROM vl GROUP BY 1),
p AS (SELECT filter_id, coalesce(sum(sales), 0) AS rev, coalesce(sum(profit), 0) AS prof, count(DISTINCT order_id) AS ord,
             avg(sd) AS sd FROM pl GROUP BY 1),
j AS (SELECT v.filter_id, coalesce(c.rev, 0.0) AS cr, coalesce(p.rev, 0.0) AS pr, coalesce(c.prof, 0.0) AS cp,
             coalesce(p.prof, 0.0) AS pp, coalesce(c.ord, 0) AS co, coalesce(p.ord, 0) AS po, c.sd AS cs, p.sd AS ps
      FROM filter_sets v LEFT JOIN c USING (filter_id) LEFT JOIN p USING (filter_id)),
k AS (SELECT *, CASE WHEN cr = 0 THEN 0.0 ELSE cp / cr * 100 END AS cm,
             CASE WHEN pr > 0 THEN pp / pr * 100 END AS pm FROM j)
SELECT filter_id, cr AS cur_revenue, pr AS prior_revenue, (cr - pr) / nullif(pr, 0) * 100 AS revenue_delta_pct,
       cp AS cur_profit, pp AS prior_profit, (cp - pp) / nullif(pp, 0) * 100 AS profit_delta_pct,
       cm AS cur_margin, pm AS prior_margin, cm - pm AS margin_delta_pts,
       co AS cur_orders, po AS prior_orders, (co - po) / nullif(po, 0)::DOUBLE * 100 AS orders_delta_pct,
       cs AS cur_ship_days, ps AS prior_ship_days, cs - ps AS ship_days_delta
FROM k
"""

SLICE_TOP_CUSTOMERS_SQL = f"""
WITH {_VIEW_LINES},
c AS (SELECT filter_id, customer_name, segment, sum(sales) AS revenue FROM vl WHERE customer_name IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM c WHERE revenue IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY round(revenue, 4) DESC, customer_name, segment NULLS LAST) <= 10
"""
