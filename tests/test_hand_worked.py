"""Products over a few lines, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from orderlens.operators import changes, forecast, insights, panels, ranking, reports
from orderlens.plans import etl_job
from orderlens.schema import LINE_COLUMNS, LINE_SCHEMA
from orderlens.sources import fact_store, versions

DEFAULT = {
    "row_id": 1, "order_id": "o1", "order_date": dt.date(2023, 3, 5), "ship_date": dt.date(2023, 3, 7), "ship_mode": "Ground",
    "customer_id": "c1", "customer_name": "Ann", "segment": "Consumer", "region": "West", "state": "Alda", "category": "Paper",
    "sub_category": "Pads", "product_id": "p1", "product_name": "Pad", "sales": 100.0, "quantity": 2, "discount": 0.1, "profit": 20.0,
}


@pytest.fixture(scope="module")
def lines(spark):
    return lambda *rows: spark.createDataFrame([tuple((DEFAULT | r).get(c) for c in LINE_COLUMNS) for r in rows], LINE_SCHEMA)


def test_rank_within_ranges(spark):
    values = [(g, v) for g in ("a", None) for v in (5.0, 5.0, 1000.0, -3.0, -3.0, 0.0, None, 5.1, None)]
    ranked = ranking.with_rank(spark.createDataFrame(values, "g string, v double"), "g", "v", "r").collect()
    assert len(ranked) == len(values)
    expected = {1000.0: 1, 5.1: 2, 5.0: 3, 0.0: 5, -3.0: 6, None: 8}
    assert all(r.r == expected[r.v] for r in ranked)


def test_states(lines, spark):
    raw = lines({}, {"sales": 50.0, "profit": 0.0}, {"state": None}, {"state": "ALDA"}, {"state": "Nowhere", "sales": 0.0, "profit": None})
    codes = spark.createDataFrame([("Alda", "AL"), ("Bree", "BR")], "state_name string, state_code string")
    found = {r.state: (r.revenue, r.avg_margin_pct, r.state_code) for r in insights.revenue_by_state(raw, codes).collect()}
    assert found == {"Alda": (150.0, 10.0, "AL"), None: (100.0, 20.0, None), "ALDA": (100.0, 20.0, None), "Nowhere": (0.0, 0.0, None)}
    assert {tuple(r) for r in insights.state_code_lookup(raw, codes).collect()} == {("Alda", "AL", 2), (None, None, 1), ("ALDA", None, 1), ("Nowhere", None, 1)}


def test_forecast(lines):
    """One series sells 100 a month and double in March; the other only began in the last month."""
    rows = [{"order_date": dt.date(2022 + m // 12, m % 12 + 1, 9), "sales": 200.0 if m % 12 == 2 else 100.0} for m in range(24)]
    rows.append({"order_date": dt.date(2023, 12, 1), "region": "East", "sales": 1300.0})
    found = {(r.region, r.order_month): (r.actual_revenue, r.forecast_revenue) for r in forecast.revenue_forecast(lines(*rows)).collect()}
    assert [m for g, m in sorted(found) if g == "West"] == ["2023-10", "2023-11", "2023-12", "2024-01", "2024-02", "2024-03"]
    assert found["West", "2023-10"] == (100.0, pytest.approx(100.0))
    assert found["East", "2023-10"] == (0.0, 0.0) and found["East", "2023-12"] == (1300.0, 0.0)
    assert found["West", "2024-03"][0] is None and found["West", "2024-03"][1] > found["West", "2024-02"][1]


def test_repeat_rate_and_order_value(lines):
    fact = lines({}, {"order_id": "o2"}, {"order_id": "o3", "customer_id": "c2", "sales": 400.0})
    row = reports.segment_performance(fact).first().asDict()
    assert row["total_revenue"] == 600.0 and row["avg_order_value"] == 200.0 and row["repeat_customer_rate"] == 0.5


def test_panels_of_null_ship_mode_and_constant_discount(lines, spark):
    raw = lines({"ship_mode": None}, {"order_id": "o2", "ship_mode": None, "profit": 40.0}, {"order_date": dt.date(2022, 1, 1), "sales": 50.0})
    views = spark.createDataFrame([(1, [2023], None, None, None, None), (2, None, None, None, None, None)],
                                  "filter_id long, years array<int>, regions array<string>, categories array<string>, segments array<string>, ship_modes array<string>")
    codes = spark.createDataFrame([("Alda", "AL")], "state_name string, state_code string")
    found = {tuple(r)[:5]: r.value for r in panels.dashboard_slice_panels(raw, views, raw, codes).collect()}
    assert found[1, "ship_mode", None, None, "order_count"] == 2
    assert found[1, "discount_margin_fit", None, None, "slope"] is None
    assert found[1, "state", "Alda", "AL", "revenue"] == 200.0 and found[2, "state", "Alda", "AL", "revenue"] == 250.0
    assert found[2, "region_year", "2023", "West", "growth_pct"] == 300.0
    assert found[1, "top_customers", "Ann", "Consumer", "revenue"] == 200.0


def test_delays_across_days(spark):
    at = lambda day, hour: dt.datetime(2024, 3, day, hour)
    feed = [(1, 7, at(9, 1), at(9, 2)), (2, 7, at(9, 5), at(12, 5)), (3, 7, at(10, 1), at(10, 1)), (4, 8, at(9, 1), at(9, 3)), (4, 8, at(9, 1), at(9, 3))]
    table = spark.createDataFrame(feed, "change_id long, row_id long, changed_at timestamp_ntz, received_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks change on March 10
    try:
        found = {r.change_id: tuple(r)[2:] for r in changes.late_change_audit(table).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {1: (3600.0, False, False), 2: (259200.0, True, True), 3: (0.0, False, False), 4: (7200.0, True, False)}


def test_nightly_refresh(lines, spark, tmp_path):
    """Row 1 is corrected, row 2 deleted, row 3 stays; a file brings one line, two others are rejected."""
    stored = lines({}, {}, {"row_id": 2}, {"row_id": 3, "order_id": " o3\t"})
    header = "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit"
    line = '90,o9,{},03/04/2023,Ground,c9,"Bo, Jr",Consumer,N,C,Alda,00001,West,p9,Paper,Pads,Pad,900.0,1,0,90.0'
    export = [(f, n, bytearray(t, "latin-1")) for f, date in (("good", "3/2/2023"), ("bad", "13/45/2023"), ("blank", " ")) for n, t in ((1, header), (2, line.format(date)))]
    export = spark.createDataFrame(export, "file_name string, line_no long, line binary")
    change = lines({"sales": 10.0}, {"row_id": 2}).selectExpr(
        "row_id as change_id", "row_id", "if(row_id = 2, 'delete', 'upsert') as op", "timestamp_ntz'2024-01-01' as changed_at", *[c for c in LINE_COLUMNS if c != "row_id"])
    for _ in range(2):
        fact = etl_job.refresh_fact(spark, stored, export, change.unionByName(change), str(tmp_path))
        found = sorted((r.row_id, r.source, r.order_id, r.sales) for r in fact.collect())
        assert found == [(1, "change", "o1", 10.0), (3, "stored", "o3", 100.0), (90, "file", "o9", 900.0)]
    outputs = versions.current(spark, str(tmp_path))
    assert {r.file_name for r in spark.read.parquet(f"{outputs}/rejected_files").collect()} == {"bad", "blank"}
    assert json.loads(fact_store.read_summary(spark, f"{outputs}/summary").toJSON().first())["total_revenue"] == 1010.0


@pytest.mark.parametrize("discount", [0.0, 0.15, 0.3, 0.7])
def test_no_line_where_all_discounts_are_equal(spark, discount):
    rows = [("c", 10.0 + n, float(n % 7), discount) for n in range(1000)]
    fact = spark.createDataFrame(rows, "category string, sales double, profit double, discount double").repartition(7)
    for fit in (insights.discount_margin_fit(fact), insights.discount_margin_fit_by_category(fact)):
        assert [(r.slope, r.intercept, r.n_points) for r in fit.collect()] == [(None, None, 1000)]
    assert insights.discount_margin_line(fact).count() == 0
