"""Every query with a reference SQL statement must return the same rows as DuckDB
running that statement over the same tables (clean and deliberately odd data)."""

from __future__ import annotations

import pytest

from orderlens.operators import changes, customers, enrich, history, insights, marts, products, quality, reports, slicing
from orderlens.plans import changes as change_jobs
from orderlens.plans import dashboard, sql_models
from orderlens.plans import reports as report_jobs
from tests.compare import compare_with_sql, duck_connection

SQL_MODULES = [changes, customers, enrich, history, insights, marts, products, quality, reports, slicing]
JOB_MODULES = [change_jobs, dashboard, sql_models, report_jobs]
SKIP = {"FACT_LINES_SQL", "STAGED_LINES_SQL"}


def _cases():
    cases = []
    for mod in SQL_MODULES:
        for attr in sorted(dir(mod)):
            if not attr.endswith("_SQL") or attr.startswith("_") or attr in SKIP:
                continue
            name = attr[: -len("_SQL")].lower()
            job = next((getattr(m, name) for m in JOB_MODULES if hasattr(m, name)), None)
            if job is not None:
                cases.append((name, job, getattr(mod, attr)))
    return cases


CASES = _cases()


def test_every_reference_has_a_job():
    assert len(CASES) >= 50


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sf001(spark, sf001, duck_sf001, name, job, sql):
    compare_with_sql(job(spark, sf001), duck_sf001, sql, rel=1e-6)


# Which of several differing rows sharing a row_id survives the merge is left open,
# and the odd tables contain such rows, so these are compared on clean data only.
OPEN_ON_ODD = {"order_lines_upsert", "monthly_trend_after_changes"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_odd(spark, odd_dir, duck_odd, name, job, sql):
    if name in OPEN_ON_ODD:
        pytest.skip("survivor among differing rows sharing a row_id is open")
    compare_with_sql(job(spark, odd_dir), duck_odd, sql, rel=1e-6)
