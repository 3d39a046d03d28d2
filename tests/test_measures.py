"""Ratios of money amounts, worked out by hand."""

from __future__ import annotations

import pytest

from orderlens.functions import measures as M


def test_ratio_is_rounded_once(spark):
    rows = [("443.55", "1095.05", 40.50), ("361.57", "1452.38", 24.89), ("1.00", "800.00", 0.13), ("-1.00", "800.00", -0.13), ("1.00", "-800.00", -0.13), ("5.00", "0.00", None), (None, "2.00", None), ("0.00", "3.00", 0.0)]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "a string, b string").select(M.to_cents("a").alias("a"), M.to_cents("b").alias("b"))
    got = [r[0] for r in df.select(M.exact_ratio("a", "b", 2, scale=100)).collect()]
    assert got == [x for *_, x in rows]


def test_margin_at_zero_sales(spark):
    df = spark.createDataFrame([(0.0, None), (None, 1.0), (4.0, 1.0), (4.0, None)], "sales double, profit double")
    assert [r[0] for r in df.select(M.line_margin()).collect()] == [0.0, None, pytest.approx(25.0), None]
