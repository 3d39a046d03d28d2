"""The history of order lines: changes in parts, late and repeated, and a hand-worked restatement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlens.operators import history
from orderlens.plans import changes as change_jobs
from orderlens.sources import tables, versions
from tests.compare import assert_rows_match


def test_changes_in_parts_give_the_same_history(spark, sf001):
    order_lines, feed = tables.order_lines(spark, sf001), tables.line_changes(spark, sf001)
    address = versions.address_of(spark, "parts", "line_history")
    # The second part came later but holds earlier changes, and repeats some of the first.
    late = F.col("change_id") % 3 == 0
    versions.replace_table(history.whole_history(order_lines, feed.where(~late)), address)
    found = change_jobs.add_to_history(spark, feed.where(late | (F.col("change_id") % 5 == 0)), address)
    whole = history.line_history(history.whole_history(order_lines, feed))
    assert found.exceptAll(whole).count() == 0 and whole.exceptAll(found).count() == 0


def test_deleted_line_and_moved_month(spark, sf001):
    """Two lines share a row id; a change moves them to one line in May, which is deleted the day after."""
    order_lines = tables.order_lines(spark, sf001).limit(1).drop("row_id", "sales", "order_date")
    rows = [(1, 10.0, dt.date(2023, 4, 1)), (1, 5.0, dt.date(2023, 4, 2)), (2, 1.0, dt.date(2023, 4, 3))]
    order_lines = order_lines.crossJoin(spark.createDataFrame(rows, "row_id long, sales double, order_date date"))
    at = lambda day: dt.datetime(2024, 1, day, 9)
    changes = [(1, 1, "upsert", at(2), 7.0, dt.date(2023, 5, 1)), (2, 1, "delete", at(3), None, None)]
    feed = spark.createDataFrame(changes, "change_id long, row_id long, op string, changed_at timestamp_ntz, sales double, order_date date")
    rest = [c for c in order_lines.columns if c not in feed.columns]
    feed = feed.withColumns({c: F.lit(None).cast(order_lines.schema[c].dataType) for c in rest})
    restated = history.revenue_restatements(order_lines, feed.unionByName(feed)).collect()
    assert_rows_match(restated, [
        (dt.date(2024, 1, 2), "2023-04", 2, 0, 16.0, 1.0),
        (dt.date(2024, 1, 2), "2023-05", 0, 1, 0.0, 7.0),
        (dt.date(2024, 1, 3), "2023-05", 1, 0, 7.0, 0.0),
    ])
    found = history.line_history(history.whole_history(order_lines, feed)).select("row_id", "version", "valid_from", "valid_to", "sales")
    assert_rows_match(found.collect(), [(1, 0, None, at(2), 10.0), (1, 0, None, at(2), 5.0), (1, 1, at(2), at(3), 7.0), (2, 0, None, None, 1.0)])
