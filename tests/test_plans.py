"""Physical-plan checks: no Python in the hot path, pruned scans, bounded top-k."""

from __future__ import annotations

import pytest

from orderlens.plans import dashboard, reports, sql_models


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.monthly_trend, reports.segment_performance, reports.fact_sales, sql_models.mart_regional_performance,
     dashboard.kpi_deltas, reports.yoy_growth_matrix, reports.top_customers],
)
def test_no_python_udfs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.revenue_by_segment(spark, sf001))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "segment" in read and "sales" in read and "customer_name" not in read


def test_top_k_is_bounded(spark, sf001):
    plan = _plan(reports.top_customers(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_sample_is_bounded(spark, sf001):
    df = reports.discount_margin_sample(spark, sf001)
    assert "TakeOrderedAndProject" in _plan(df)
    rows = df.collect()
    assert len(rows) == min(2000, spark.read.parquet(f"{sf001}/order_lines.parquet").count())
