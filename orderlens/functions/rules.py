"""The four business rules that flag an order line as anomalous."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Discounts are valid from 0 to 0.8, both bounds included.
DISCOUNT_MIN = 0.0
DISCOUNT_MAX = 0.8

RULE_NAMES = [
    "sales_lte_zero",
    "discount_out_of_range",
    "quantity_lte_zero",
    "profit_exceeds_sales",
]

# Labels of the rules in the data-quality report, in rule order.
RULE_LABELS = {
    "sales_lte_zero": "Sales <= 0",
    "discount_out_of_range": "Discount outside 0–0.8",
    "quantity_lte_zero": "Quantity <= 0",
    "profit_exceeds_sales": "Profit > Sales (impossible margin)",
}


def _num(name: str) -> Column:
    # NaN compares as missing, never as "greater than everything".
    return F.nanvl(F.col(name), F.lit(None).cast("double"))


def rule_columns() -> dict[str, Column]:
    """Rule name -> non-null boolean; a comparison with null is false."""
    sales, discount, profit = _num("sales"), _num("discount"), _num("profit")
    raw = {
        "sales_lte_zero": sales <= 0,
        "discount_out_of_range": (discount < DISCOUNT_MIN) | (discount > DISCOUNT_MAX),
        "quantity_lte_zero": F.col("quantity") <= 0,
        "profit_exceeds_sales": profit > sales,
    }
    return {name: F.coalesce(expr, F.lit(False)) for name, expr in raw.items()}


def is_anomaly() -> Column:
    """True when any rule holds; never null."""
    flags = list(rule_columns().values())
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out
