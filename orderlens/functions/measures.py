"""Business measures defined once and shared by every report, mart and panel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Tier labels, from worst to best.
LOSS, LOW, MEDIUM, HIGH = "Loss", "Low", "Medium", "High"


def null_double() -> Column:
    """A typed null double literal."""
    return F.lit(None).cast("double")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """Floating NaN becomes NULL so that comparisons and sums treat it as missing."""
    return F.nanvl(_c(col), null_double())


def line_margin(sales: Column | str = "sales", profit: Column | str = "profit") -> Column:
    """Line margin in percent: 0 at zero sales whatever the profit, else profit / sales * 100, null on null input."""
    s, p = _c(sales), _c(profit)
    return F.when(s == 0, F.lit(0.0)).otherwise(F.try_divide(p, s) * 100.0)


def unit_price(sales: Column | str = "sales", quantity: Column | str = "quantity") -> Column:
    """Sales per unit: 0 at zero quantity whatever the sales, else null on null input."""
    s, q = _c(sales), _c(quantity)
    return F.when(q == 0, F.lit(0.0)).otherwise(F.try_divide(s.cast("double"), q.cast("double")))


def ratio_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator * 100 as a double; null when the denominator is 0 or null."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double")) * 100.0


def exact_sum(amount: Column | str) -> Column:
    """Sum of a double column as a double, added as decimals: equal amounts have equal sums in whatever order they come."""
    return F.sum(_c(amount).try_cast("decimal(28,10)")).cast("double")


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """(current / previous - 1) * 100; null when previous is 0 or null."""
    ratio = F.try_divide(_c(current).cast("double"), _c(previous).cast("double"))
    return (ratio - 1.0) * 100.0


def change_pct(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous * 100; null when previous is 0 or null."""
    cur, prev = _c(current).cast("double"), _c(previous).cast("double")
    return F.try_divide(cur - prev, prev) * 100.0


def abs_change_pct(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / |previous| * 100; null when previous is 0 or null."""
    cur, prev = _c(current).cast("double"), _c(previous).cast("double")
    return F.try_divide(cur - prev, F.abs(prev)) * 100.0


def round_half_up(col: Column | str, places: int) -> Column:
    """Round halves away from zero (Spark's ``round`` uses HALF_UP on decimal and double)."""
    return F.round(_c(col), places)


def to_cents(col: Column | str) -> Column:
    """Money as decimal(18,2); the cast rounds the written value half away from zero."""
    return _c(col).cast("decimal(18,2)")


def etl_profit_tier(margin: Column | str = "margin_pct", profit: Column | str = "profit") -> Column:
    """Tier on the unrounded line margin: Loss for negative profit, else Loss/Low/Medium/High
    at 0, 10 and 20 (a margin of exactly 20 is High); null when the margin is null."""
    m, p = _c(margin), _c(profit)
    return (
        F.when(p < 0, F.lit(LOSS))
        .when(m.isNull(), F.lit(None).cast("string"))
        .when(m < 0, F.lit(LOSS))
        .when(m < 10, F.lit(LOW))
        .when(m < 20, F.lit(MEDIUM))
        .otherwise(F.lit(HIGH))
    )


def sql_profit_tier(rounded_margin: Column | str, profit: Column | str) -> Column:
    """Tier on the cent-rounded margin: Loss for negative profit, Low below 10, Medium from
    10 to 20 inclusive, otherwise High (a null margin or profit is High)."""
    m, p = _c(rounded_margin), _c(profit)
    return (
        F.when(p < 0, F.lit(LOSS))
        .when(m < 10, F.lit(LOW))
        .when((m >= 10) & (m <= 20), F.lit(MEDIUM))
        .otherwise(F.lit(HIGH))
    )


def mean_margin_tier(mean_margin: Column | str) -> Column:
    """Tier of a group's mean margin: Loss below 0, Low below 10, Medium up to and
    including 20, otherwise High (a null mean is High)."""
    m = _c(mean_margin)
    return (
        F.when(m < 0, F.lit(LOSS))
        .when(m < 10, F.lit(LOW))
        .when(m <= 20, F.lit(MEDIUM))
        .otherwise(F.lit(HIGH))
    )


def sum_or_null(col: Column | str) -> Column:
    """Sum that skips nulls and is null when every value is null."""
    return F.sum(_c(col))


def order_month(date: Column | str = "order_date") -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(_c(date), "yyyy-MM")


def order_quarter(date: Column | str = "order_date") -> Column:
    """Quarter label such as ``Q3 2021``."""
    d = _c(date)
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string"))


def ship_days(ship: Column | str = "ship_date", order: Column | str = "order_date") -> Column:
    """Whole days from order to shipping; may be negative."""
    return F.datediff(_c(ship), _c(order))


def exact_ratio(numerator: Column | str, denominator: Column | str, places: int, scale: int = 1) -> Column:
    """round(numerator * scale / denominator, places) of two amounts in cents, as a double;
    null when the denominator is 0 or null.

    Both are taken as whole cents and divided as whole numbers, with half the divisor added
    first, so the true quotient is rounded once and exact halves go away from zero.
    """
    num, den = ((_c(c).cast("decimal(20,2)") * 100).cast("decimal(20,0)") for c in (numerator, denominator))
    scaled = F.abs(num) * F.lit(2 * scale * 10**places).cast("decimal(10,0)") + F.abs(den)
    steps = F.call_function("div", scaled, F.nullif(F.abs(den), F.lit(0).cast("decimal(20,0)")) * 2)
    sign = F.when((num < 0) != (den < 0), -1).otherwise(1)
    return sign * steps / float(10**places)


def exact_mean(col: Column | str, places: int) -> Column:
    """Mean of an integer column rounded on its exact decimal value."""
    return F.round(F.avg(_c(col).cast("decimal(20,10)")), places).cast("double")
