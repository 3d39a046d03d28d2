"""Data tests over the SQL models: counts against reference SQL, and the rows that are kept."""

from __future__ import annotations

import os

import pytest

from orderlens.operators import lines, marts
from orderlens.plans import model_tests
from orderlens.sources import versions
from tests.compare import assert_rows_match, duck_connection


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_counts_and_failing_rows(spark, data_root, name):
    folder = os.path.join(data_root, name)
    con = duck_connection(folder)
    con.execute(f"CREATE VIEW stg_orders AS {lines.STAGED_LINES_SQL}")
    for view in ["stg_products", "stg_customers", "mart_exec_kpis", *model_tests.REVENUE_MARTS]:
        con.execute(f"CREATE VIEW {view} AS {getattr(marts, view.upper() + '_SQL')}")
    found = model_tests.sql_models_test(spark, folder).collect()
    expected = con.execute(model_tests.SQL_MODELS_TEST_SQL).fetchall()
    assert len(found) == 14
    assert_rows_match(found, [(*row, row[3] == 0) for row in expected])
    stored = spark.read.parquet(versions.current(spark, versions.address_of(spark, folder, "sql_models_test")))
    late = stored.where("test = 'not_negative'")
    assert late.count() == next(r.failures for r in found if r.test == "not_negative")
    assert late.where("get_json_object(row, '$.ship_days') >= 0").count() == 0


def test_no_lines(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "order_lines.parquet")).limit(0)
    codes = spark.read.parquet(os.path.join(sf001, "state_codes.parquet"))
    address = versions.address_of(spark, "no-lines", "sql_models_test")
    found = model_tests.run_model_tests(spark, model_tests.publish_views(raw), codes, address).collect()
    assert len(found) == 14 and all(r.passed for r in found)
