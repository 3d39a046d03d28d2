"""Chances of another order: how well they hold, and that they only look back."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators import customers, lines
from orderlens.sources import tables


@pytest.fixture(scope="module")
def fact(spark, data_root):
    return lines.fact_lines(tables.order_lines(spark, os.path.join(data_root, "sf0.1")))


def test_chances_hold_in_the_backtest_and_only_look_back(fact):
    found = customers.customer_reorder_odds(fact).toPandas()
    assert found.chance.between(0, 1).all() and not found.duplicated(["customer_id", "stage"]).any()
    assert found.ordered_again[found.stage == "forecast"].isna().all()
    test = found[found.stage == "backtest"].set_index("customer_id")
    again = test.ordered_again.astype(bool)
    ranks, n = test.chance.rank(), again.sum()
    assert (ranks[again].sum() - n * (n + 1) / 2) / (n * (~again).sum()) > 0.65
    assert test.chance.sum() == pytest.approx(n, rel=0.2)

    last = fact.where("customer_id is not null").agg(F.max("order_date")).first()[0]
    cut = last - dt.timedelta(days=customers.AHEAD)
    earlier = fact.where(F.col("order_date") <= cut)
    assert earlier.where((F.col("order_date") == cut) & F.col("customer_id").isNotNull()).count() > 0
    then = customers.customer_reorder_odds(earlier).where("stage = 'forecast'").toPandas().set_index("customer_id")
    assert then.chance.sort_index().equals(test.chance.sort_index())


def test_short_history_and_no_lines(fact):
    day = fact.where("customer_id is not null and order_date = date'2021-05-03'")
    assert {(r.stage, r.chance) for r in customers.customer_reorder_odds(day).collect()} == {("forecast", 0.5)}
    assert customers.customer_reorder_odds(fact.limit(0)).count() == 0
