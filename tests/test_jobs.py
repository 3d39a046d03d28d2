"""Whole jobs: the batch ETL, the SQL models, the stored fact and the approximate aggregates."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from orderlens.plans import etl_job, ingest, reports, sql_models
from orderlens.schema import LINE_FIELDS
from orderlens.sources import fact_store, tables, versions


def test_etl_job_writes_all_outputs(spark, sf001):
    out = tempfile.mkdtemp(prefix="orderlens-etl-")
    result = etl_job.run_sales_etl(spark, tables.export_lines(spark, sf001), out)
    for name in ["fact_sales", "monthly_trend", "regional_performance", "product_performance",
                 "segment_performance", "exec_summary", "rejected_files"]:
        assert os.path.exists(os.path.join(result.paths[name], "_SUCCESS")), name
    assert any(p.startswith("order_year=") for p in os.listdir(result.paths["fact_sales"]))
    n = result.fact.count()
    issues = result.issues.collect()[0]
    assert issues.total_rows == n
    again = etl_job.run_sales_etl(spark, tables.export_lines(spark, sf001), out)
    assert again.fact.count() == n
    assert versions.versions(spark, out) == [os.path.dirname(r.paths["fact_sales"]) for r in (result, again)]
    assert result.fact.count() == n  # who reads the first run's outputs isn't disturbed
    summary = fact_store.read_summary(spark, os.path.join(versions.current(spark, out), "exec_summary")).collect()[0]
    assert summary.total_orders > 0 and len(summary.revenue_by_month) > 0


def test_etl_reports_hold_what_the_fact_gives(spark, sf001):
    result = etl_job.run_sales_etl(spark, tables.export_lines(spark, sf001), tempfile.mkdtemp(prefix="orderlens-etl-"))
    for name, (build, order_by, _) in etl_job.REPORTS.items():
        expected = build(result.fact)
        files = spark.read.schema(expected.schema).option("header", "true").option("escape", '"').csv(result.paths[name])
        key = lambda r: tuple((r[c] is None, str(r[c])) for c in (*order_by, expected.columns[1]))
        rows = zip(sorted(files.collect(), key=key), sorted(expected.collect(), key=key), strict=True)
        assert all(a == pytest.approx(b, nan_ok=True) if isinstance(b, float) else a == b for x, y in rows for a, b in zip(x, y))


def small_source(spark, rows):
    """A folder with order lines of the given row ids and sales."""
    folder = tempfile.mkdtemp(prefix="orderlens-source-")
    lines = spark.createDataFrame(rows, "row_id long, sales double")
    columns = [F.col(c) if c in lines.columns else F.lit(None).cast(t).alias(c) for _, c, t in LINE_FIELDS]
    lines.select(*columns).write.mode("append").parquet(tables.table_path(folder, "order_lines"))
    return folder


def test_no_task_writes_a_whole_large_year(spark):
    """All lines come from one task and nearly all are of one year."""
    fact = spark.range(4000).selectExpr("id as row_id", "if(id < 9, null, 2023) as order_year").coalesce(1)
    path = os.path.join(tempfile.mkdtemp(prefix="orderlens-fact-"), "fact")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would join parts as small as these again
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        fact_store.write_fact(fact, path)
    finally:
        spark.conf.set(merging, before)
    stored = fact_store.read_fact(spark, path, ["row_id", "order_year"])
    assert sorted(stored.collect(), key=lambda r: r.row_id) == fact.collect()
    assert max(r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()) < 2000


def test_a_run_that_fails_halfway_changes_nothing(spark):
    address = tempfile.mkdtemp(prefix="orderlens-versions-")
    versions.replace_table(spark.range(3), address)
    unfinished = versions.new_version(spark, address)
    spark.range(9).write.parquet(unfinished)
    assert spark.read.parquet(versions.current(spark, address)).count() == 3
    versions.replace_table(spark.range(4), address)
    assert spark.read.parquet(versions.current(spark, address)).count() == 4


def test_raw_table_is_replaced_by_a_rerun(spark, sf001):
    first, again = ingest.raw_table_load(spark, sf001), ingest.raw_table_load(spark, sf001)
    stored = spark.read.parquet(versions.current(spark, versions.address_of(spark, sf001, ingest.RAW_TABLE)))
    assert first.count() == again.count() == stored.count()


def test_sql_models_publish_views(spark, sf001):
    counts = {r.view_name: r.row_count for r in sql_models.sql_models_build(spark, sf001).collect()}
    assert set(counts) == set(sql_models.VIEW_NAMES)
    assert counts["mart_exec_kpis"] == 1
    assert spark.sql("SELECT count(*) FROM mart_state_performance").collect()[0][0] == counts["mart_state_performance"]


def test_approximate_aggregates_within_bounds(spark, sf001):
    path = os.path.join(sf001, "order_lines.parquet")
    p75 = reports.sales_p75_approx(spark, sf001).collect()[0].p75_sales
    n, below = duckdb.sql(f"SELECT count(sales), count(*) FILTER (WHERE sales <= {p75}) FROM '{path}'").fetchall()[0]
    assert 0.74 * n <= below <= 0.76 * n
    exact = dict(duckdb.sql(
        f"SELECT strftime(order_date, '%Y-%m'), count(DISTINCT customer_id) FROM '{path}' GROUP BY 1").fetchall())
    got = {r.order_month: r.approx_customers for r in reports.monthly_customers_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for month, count in exact.items():
        assert got[month] == count if count < 100 else abs(got[month] - count) <= 0.05 * count
    heavy = {r.product_id for r in reports.top_products_approx(spark, sf001).collect()}
    total = duckdb.sql(f"SELECT sum(sales) FROM '{path}'").fetchall()[0][0]
    sums = dict(duckdb.sql(f"SELECT product_id, sum(sales) FROM '{path}' WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    assert {p for p, s in sums.items() if s is not None and s >= 0.01 * total} <= heavy
    assert all(sums[p] >= 0.009 * total for p in heavy)


def test_dashboard_panels_agree_with_single_view_queries(spark, sf001):
    from orderlens.operators import insights, lines
    from orderlens.plans import dashboard

    panels = dashboard.dashboard_slice_panels(spark, sf001).cache()
    for filter_id in (1, 2, 3):
        got = {r.metric: r.value for r in panels.where(
            f"panel = 'discount_margin_fit' AND filter_id = {filter_id}").collect()}
        ids = dashboard.slice_filter(spark, sf001, filter_id).select("row_id").distinct()
        view_lines = lines.fact_lines(tables.order_lines(spark, sf001)).join(ids, "row_id", "left_semi")
        fit = insights.discount_margin_fit(view_lines).collect()[0]
        if fit.slope is None:
            assert got.get("slope") is None
        else:
            assert got["slope"] == pytest.approx(fit.slope, rel=1e-6)
            assert got["intercept"] == pytest.approx(fit.intercept, rel=1e-6)
        seg = {r.key: r.value for r in panels.where(f"panel = 'segment' AND filter_id = {filter_id}").collect()}
        expected = {r.segment: r.revenue for r in insights.revenue_by_segment(view_lines).collect()}
        assert seg.keys() == expected.keys()
        for k, v in expected.items():
            assert seg[k] == pytest.approx(v, rel=1e-9) if v is not None else seg[k] is None
    panels.unpersist()
