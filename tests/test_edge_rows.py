"""Hand-checkable order lines covering the boundary and null cases of every measure."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import enrich, lines, marts, quality, reports
from orderlens.schema import LINE_SCHEMA


def _line(row_id, order, product, month, sales, qty, discount, profit, customer="C1"):
    y, m = map(int, month.split("-"))
    d = dt.date(y, m, 15)
    return (
        row_id, order, d, d + dt.timedelta(days=3), "Ground", customer, "Ann Example", "Consumer",
        "Norland", "Amberport", "Ashhaven", "01234", "East", product, "Furniture", "Seating", f"Chair {product}",
        sales, qty, discount, profit,
    )


EDGE_ROWS = [
    _line(1, "O1", "P1", "2020-01", 100.0, 2, 0.0, 20.0),
    _line(2, "O1", "P1", "2020-01", 100.0, 2, 0.1, 10.0),
    _line(3, "O2", "P2", "2020-02", 50.0, 1, 0.8, 0.0),
    _line(4, "O3", "P3", "2020-04", 200.0, 4, 0.81, -50.0),
    _line(5, "O4", "P2", "2020-04", 0.0, 1, 0.1, 5.0),
    _line(6, "O5", "P3", "2021-01", 300.0, 0, 0.0, 90.0),
    _line(7, "O6", "P4", "2021-01", -10.0, 1, -0.1, 2.0),
    _line(8, "O7", "P1", "2021-03", 1000.0, 5, 0.2, 99.96),
    _line(9, "O8", "P4", "2021-03", None, 1, 0.0, 3.0),
    _line(10, "O9", "P2", "2023-06", 40.0, 1, 0.0, None),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, LINE_SCHEMA)


def test_line_margins_and_tiers(edge):
    fact = enrich.fact_sales(lines.fact_lines(edge))
    got = {r.row_id: (r.margin_pct, r.profit_tier) for r in fact.collect()}
    assert got[1] == (20.0, "High")
    assert got[2] == (10.0, "Medium")
    assert got[3] == (0.0, "Low")
    assert got[4] == (-25.0, "Loss")
    assert got[5] == (0.0, "Low")
    assert got[6] == (30.0, "High")
    assert got[7] == (-20.0, "Loss")
    assert got[8][0] == pytest.approx(9.996) and got[8][1] == "Low"
    assert got[9] == (None, None)
    assert got[10] == (None, None)


def test_sql_tiers_use_rounded_margin(edge):
    enriched = marts.int_sales_enriched(lines.staged_lines(edge))
    got = {r.row_id: (r.margin_pct, r.profit_tier, r.unit_price) for r in enriched.collect()}
    assert 9 not in got  # missing sales: dropped by staging
    assert got[1][:2] == (20.0, "Medium")
    assert got[5][:2] == (None, "High")
    assert got[7][:2] == (-20.0, "Low")
    assert got[8][:2] == (10.0, "Medium")
    assert got[10][:2] == (None, "High")
    assert got[6][2] is None


def test_unit_price_zero_quantity_in_fact(edge):
    fact = enrich.fact_sales(lines.fact_lines(edge))
    assert {r.row_id: r.unit_price for r in fact.collect()}[6] == 0.0


def test_rule_counts_and_totals(edge):
    issues = quality.validation_summary(edge).collect()[0]
    assert issues.duplicate_order_product == 2
    assert (issues.sales_lte_zero, issues.discount_out_of_range, issues.quantity_lte_zero,
            issues.profit_exceeds_sales) == (2, 2, 1, 2)
    assert issues.total_anomalies == 4 and issues.clean_rows == 6 and issues.total_rows == 10
    assert issues.null_counts == {"sales": 1, "profit": 1}
    totals = quality.quality_totals(edge).collect()[0]
    assert (totals.rows_loaded, totals.rule_hits, totals.flagged_rows, totals.clean_rows) == (10, 7, 4, 6)


def test_high_value_threshold(edge):
    row = enrich.high_value_threshold(edge).collect()[0]
    assert row.p75_sales == 200.0 and row.high_value_lines == 2
    fact = enrich.fact_sales(lines.fact_lines(edge))
    flags = {r.row_id: r.is_high_value_order for r in fact.collect()}
    assert flags[6] and flags[8] and not flags[4] and flags[9] is False


def test_monthly_growth_skips_gaps(edge):
    trend = reports.monthly_trend(lines.fact_lines(edge)).orderBy("order_month").collect()
    assert [r.total_revenue for r in trend] == [200.0, 50.0, 200.0, 290.0, 1000.0, 40.0]
    growth = [None if r.mom_revenue_growth_pct is None else round(r.mom_revenue_growth_pct, 2) for r in trend]
    assert growth == [None, -75.0, 300.0, 45.0, 244.83, -96.0]


def test_zero_growth_base_is_null(spark):
    rows = [_line(1, "A", "P", "2020-01", 0.0, 1, 0.0, 0.0), _line(2, "B", "P", "2020-02", 10.0, 1, 0.0, 1.0)]
    trend = reports.monthly_trend(spark.createDataFrame(rows, LINE_SCHEMA)).orderBy("order_month").collect()
    assert trend[1].mom_revenue_growth_pct is None


def test_repeat_customer_rate(spark):
    rows = [
        _line(1, "A", "P", "2020-01", 10.0, 1, 0.0, 1.0, customer="C1"),
        _line(2, "B", "P", "2020-02", 10.0, 1, 0.0, 1.0, customer="C1"),
        _line(3, "C", "P", "2020-03", 10.0, 1, 0.0, 1.0, customer="C2"),
        _line(4, "C", "Q", "2020-03", 30.0, 1, 0.0, 1.0, customer="C2"),
    ]
    seg = reports.segment_performance(spark.createDataFrame(rows, LINE_SCHEMA)).collect()[0]
    assert seg.total_customers == 2 and seg.repeat_customer_rate == 0.5
    assert seg.avg_order_value == pytest.approx((10 + 10 + 40) / 3)


def test_rank_ties_share_lowest_rank(spark):
    rows = [
        _line(1, "A", "P1", "2020-01", 10.0, 1, 0.0, 1.0),
        _line(2, "B", "P2", "2020-01", 10.0, 1, 0.0, 1.0),
        _line(3, "C", "P3", "2020-01", 5.0, 1, 0.0, 1.0),
    ]
    ranks = sorted(r.revenue_rank for r in reports.product_performance(spark.createDataFrame(rows, LINE_SCHEMA)).collect())
    assert ranks == [1, 1, 3]


def test_null_group_key_is_its_own_group(spark):
    rows = [_line(1, "A", "P1", "2020-01", 10.0, 1, 0.0, 1.0), _line(2, "B", "P2", "2020-01", 5.0, 1, 0.0, 1.0)]
    df = spark.createDataFrame(rows, LINE_SCHEMA).withColumn(
        "region", F.when(F.col("row_id") == 2, F.lit(None)).otherwise(F.col("region"))
    )
    got = {r.region: r.total_revenue for r in reports.regional_performance(df).collect()}
    assert got == {"East": 10.0, None: 5.0}


def test_empty_table(spark):
    empty = spark.createDataFrame([], LINE_SCHEMA)
    assert reports.monthly_trend(empty).count() == 0
    row = quality.quality_totals(empty).collect()[0]
    assert (row.rows_loaded, row.rule_hits, row.flagged_rows, row.clean_rows) == (0, 0, 0, 0)
    assert enrich.high_value_threshold(empty).collect()[0].p75_sales is None
