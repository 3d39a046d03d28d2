"""Views as bits: more views than one number holds, views a year earlier, and bounds on customers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from orderlens.operators import slicing

VIEW = "filter_id long, label string, years array<int>, regions array<string>, categories array<string>, segments array<string>, ship_modes array<string>"
LINE = (
    "order_id string, order_date date, ship_date date, customer_id string, customer_name string, region string, state string, category string,"
    " sub_category string, segment string, ship_mode string, sales double, profit double, quantity int, discount double"
)


@pytest.fixture(scope="module")
def made_up(spark):
    """150 views and 600 lines with nulls, values that no view lists, and lists that match nothing."""
    chance = random.Random(5)
    some = lambda values: chance.choice([None, [], chance.sample(values, 2), [None], [values[0], "elsewhere" if isinstance(values[0], str) else 1900]])
    text = lambda *values: [*values, None]
    options = ([2021, 2022, 2023], ["West", "East", "North"], ["Paper", "Desks"], ["Home", "Firm"], ["Ground", "Air"])
    views = [(n, None, *(some(o) for o in options)) for n in range(150)]
    lines = [
        (chance.choice(text("o1", "o2", *(f"o{i}" for i in range(90)))), dt.date(chance.choice([2020, 2021, 2022, 2023]), 3, 1), None, "c", f"n{chance.randrange(40)}",
         *(chance.choice(text(*o)) for o in (options[1], ["Alda"], options[2], ["Pads"], options[3], options[4])), float(chance.randrange(-20, 400)), 1.0, 1, 0.1)
        for _ in range(600)
    ]
    return views, lines, spark.createDataFrame(views, VIEW), spark.createDataFrame(lines, LINE)


def inside(view, line, shift=0):
    values = line[1].year + shift, line[5], line[7], line[9], line[10]
    return all(not listed or (value is not None and value in listed) for listed, value in zip(view[2:], values))


def test_lines_and_orders_of_every_view(made_up):
    views, lines, view_rows, fact = made_up
    bits = slicing.view_bits(view_rows, with_prior=True)
    assert len(bits.names) == 5
    found = slicing.with_orders(slicing.sums_in_views(fact, bits, ["all", "region"]), slicing.orders_in_views(fact, bits, ["all"]))
    got = {(r.filter_id, r.side): (r.lines, r.orders) for r in found.where("panel = 'all'").collect()}
    expected = {}
    for view in views:
        for side, shift in (("cur", 0), ("prior", 1)):
            own = [line for line in lines if inside(view, line, shift)]
            if own:
                expected[view[0], side] = len(own), len({line[0] for line in own if line[0]})
    assert got == expected


def test_few_customers_are_looked_at(made_up, monkeypatch):
    views, lines, view_rows, fact = made_up
    monkeypatch.setattr(slicing, "FIRST_CUSTOMERS", 8)
    looked_at = []
    plain = slicing.ViewBits.per_view

    def counted(self, sums, least=None):
        rows = plain(self, sums, least)
        looked_at.append(rows.count())
        return rows

    monkeypatch.setattr(slicing.ViewBits, "per_view", counted)
    found = {}
    for r in slicing.slice_top_customers(fact, view_rows, k=2).collect():
        found.setdefault(r.filter_id, set()).add((r.customer_name, r.segment, r.revenue))
    expected, pairs = {}, 0
    for view in views:
        sums: dict = {}
        for line in lines:
            if inside(view, line):
                pairs += 1
                sums[line[4], line[9]] = sums.get((line[4], line[9]), 0) + line[11]
        best = sorted(sums.items(), key=lambda item: (-item[1], item[0][0], item[0][1] is None, item[0][1] or ""))[:2]
        if best:
            expected[view[0]] = {(*who, revenue) for who, revenue in best}
    assert found == expected
    assert looked_at[1] < 0.9 * pairs


def test_without_any_view(made_up):
    _, _, view_rows, fact = made_up
    none = view_rows.where("false")
    for panel in (slicing.slice_region_revenue, slicing.slice_monthly_trend, slicing.kpi_deltas, slicing.slice_overview, slicing.slice_top_customers):
        assert panel(fact, none).count() == 0
