"""Exact quantile by distributed selection against DuckDB's interpolated quantile."""

from __future__ import annotations

import os

import duckdb
import pytest

from orderlens.operators.quantiles import exact_quantile


@pytest.mark.parametrize("q", [0.0, 0.25, 0.75, 0.9, 1.0])
@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_matches_duckdb(spark, sf001, q, accuracy):
    path = os.path.join(sf001, "order_lines.parquet")
    expected = duckdb.sql(f"SELECT quantile_cont(sales, {q}) FROM '{path}'").fetchall()[0][0]
    assert exact_quantile(spark.read.parquet(path), "sales", q, accuracy) == pytest.approx(expected, rel=1e-12)


def test_most_rows_share_one_value(spark):
    df = spark.range(20_000).selectExpr("CASE WHEN id % 10 = 0 THEN id ELSE 7.5 END AS sales")
    assert exact_quantile(df, "sales", 0.75, accuracy=100) == 7.5
    assert exact_quantile(df, "sales", 0.95, accuracy=100) == pytest.approx(9990.5, abs=1)


def test_small_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "sales double")
    assert exact_quantile(df, "sales", 0.75) == pytest.approx(4.75)
    assert exact_quantile(df.where("sales > 100"), "sales", 0.75) is None
    assert exact_quantile(spark.createDataFrame([(7.0,)], "sales double"), "sales", 0.75) == 7.0
