"""Ranks over many small ranges equal plain ranks."""

from __future__ import annotations

import operator
import random
from functools import reduce

import pytest
from pyspark.sql import functions as F

from orderlens.operators import insights, ranking, reports


@pytest.mark.parametrize("range_values", [7, 1 << 18])
def test_equals_plain_ranks(spark, monkeypatch, range_values):
    monkeypatch.setattr(ranking, "RANGE_VALUES", range_values)
    chance = random.Random(3)
    rows = [(n, chance.choice(["a", "b", "b", "b", None]), chance.choice([None, -1.5, 0.0, float(chance.randrange(60))])) for n in range(400)]
    ranked = ranking.with_rank(spark.createDataFrame(rows, "id long, kind string, size double"), "kind", "size", "place")
    above = lambda own, other: other is not None and (own is None or other > own)
    expected = {n: 1 + sum(k == kind and above(size, s) for _, k, s in rows) for n, kind, size in rows}
    assert {r.id: r.place for r in ranked.collect()} == expected


def test_no_task_grows_with_the_groups(spark, monkeypatch):
    monkeypatch.setattr(ranking, "RANGE_VALUES", 100)
    stored = []
    monkeypatch.setattr(ranking, "materialize", lambda df: stored.append(df.cache()) or stored[-1])
    rows = spark.range(5_000).select(F.lit("same").alias("kind"), (F.col("id") * 1.0).alias("size"))
    assert ranking.with_rank(rows, "kind", "size", "place").agg(F.max("place")).first()[0] == 5_000
    assert stored[1].groupBy("_range").count().agg(F.max("count")).first()[0] < 300


AMOUNTS = [0.1, 0.2, 0.3, 1e6, 0.7, 12.34, 1e-4]


def test_equal_revenue_is_tied_in_any_order(spark):
    """Sums of doubles depend on the order of adding, so equal products would get different ranks."""
    orders = [sorted(AMOUNTS), sorted(AMOUNTS, reverse=True), AMOUNTS]
    assert len({reduce(operator.add, own) for own in orders}) > 1
    lines = [("c", "s", f"p{n}", f"o{i}", 1, amount, 0.0) for n, own in enumerate(orders) for i, amount in enumerate(own)]
    fact = spark.createDataFrame(lines, "category string, sub_category string, product_name string, order_id string, quantity int, sales double, profit double").coalesce(1)
    assert {r.revenue_rank for r in reports.product_performance(fact).collect()} == {1}
    customers = fact.select(F.col("product_name").alias("customer_name"), F.lit("x").alias("segment"), "sales")
    assert [r.customer_name for r in insights.top_customers(customers).collect()] == ["p0", "p1", "p2"]
