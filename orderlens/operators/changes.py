"""Merging the order-line change feed and auditing its delivery.

Messages sharing a ``change_id`` are redelivered copies and count once.  Per
``row_id`` the change with the latest ``changed_at`` wins, ties going to the
larger ``change_id``; an upsert replaces (or adds) the line and a delete removes
it.  The winner is found with ``max_by`` - a partial aggregate - so a row changed
very often is reduced map-side instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import order_month
from orderlens.schema import LINE_COLUMNS

UPSERT, DELETE = "upsert", "delete"
LATE_AFTER_SECONDS = 3600


def unique_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (redelivered copies are identical)."""
    return changes.dropDuplicates(["change_id"])


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change of every row_id: op, version and the full new line."""
    line_cols = [c for c in LINE_COLUMNS if c != "row_id"]
    order = F.struct("changed_at", "change_id")
    won = changes.groupBy("row_id").agg(
        F.max_by(F.struct("op", "changed_at", "change_id", *line_cols), order).alias("w")
    )
    return won.select("row_id", "w.*")


def base_lines(order_lines: DataFrame) -> DataFrame:
    """The order lines with one row per row_id.

    Identical repeats collapse; when rows sharing a row_id differ, the largest by
    value survives, so every rerun keeps the same row.  ``max`` over a struct is a
    partial aggregate, so a row_id repeated many times is reduced map-side.
    """
    values = [c for c in LINE_COLUMNS if c != "row_id"]
    kept = order_lines.groupBy("row_id").agg(F.max(F.struct(*values)).alias("_line"))
    return kept.select("row_id", "_line.*")


def merge_changes(order_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Order lines after applying the change feed: untouched lines stay, the latest
    upsert of a row replaces or adds it, the latest delete removes it."""
    latest = latest_changes(changes)
    untouched = base_lines(order_lines).join(latest.select("row_id"), "row_id", "left_anti")
    upserts = latest.where(F.col("op") == UPSERT).select(*LINE_COLUMNS)
    return untouched.select(*LINE_COLUMNS).unionByName(upserts)


def monthly_after_changes(merged: DataFrame) -> DataFrame:
    """Revenue, distinct orders and lines per month of the merged lines."""
    return merged.groupBy(order_month().alias("order_month")).agg(
        F.sum("sales").alias("total_revenue"),
        F.countDistinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("line_count"),
    )


def late_change_audit(changes: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Delivery delay of every change and whether a newer change of the same row had
    already arrived before it.

    Changes of the same day are compared with each other; for later days only the earliest
    arrival of each day counts, so a row changed very often is spread over its days.
    """
    own_day = F.to_date("changed_at")
    u = unique_changes(changes).select("change_id", "row_id", "changed_at", "received_at", own_day.alias("day"))
    newer_first = Window.partitionBy("row_id", "day").orderBy(F.desc("changed_at"), F.desc("change_id"))
    same_day = F.min("received_at").over(newer_first.rowsBetween(Window.unboundedPreceding, -1))
    days = u.groupBy("row_id", "day").agg(F.min("received_at").alias("first"))
    days = days.groupBy("row_id").agg(F.collect_list(F.struct("day", "first")).alias("days"))
    later_days = F.array_min(F.transform(F.filter("days", lambda d: d["day"] > F.col("day")), lambda d: d["first"]))
    delay = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at")) / 1_000_000.0
    return u.withColumn("same_day", same_day).join(days, "row_id").select(
        "change_id",
        "row_id",
        delay.alias("delay_seconds"),
        (delay > late_after_seconds).alias("is_late"),
        F.coalesce(F.least("same_day", later_days) < F.col("received_at"), F.lit(False)).alias("superseded"),
    )


_LINES = ", ".join(LINE_COLUMNS)
_MERGED = f"""
c AS (SELECT DISTINCT ON (change_id) * FROM line_changes),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM c) WHERE rn = 1),
b AS (SELECT DISTINCT ON (row_id) * FROM order_lines),
merged AS (
  SELECT {_LINES} FROM b WHERE row_id NOT IN (SELECT row_id FROM w)
  UNION ALL SELECT {_LINES} FROM w WHERE op = 'upsert'
)"""

ORDER_LINES_UPSERT_SQL = f"WITH {_MERGED} SELECT * FROM merged"

MONTHLY_TREND_AFTER_CHANGES_SQL = f"""
WITH {_MERGED}
SELECT strftime(order_date, '%Y-%m') AS order_month, sum(sales) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       count(*) AS line_count
FROM merged GROUP BY 1
"""

LATE_CHANGE_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM line_changes)
SELECT a.change_id, a.row_id, epoch_us(a.received_at - a.changed_at) / 1e6 AS delay_seconds,
       epoch_us(a.received_at - a.changed_at) / 1e6 > 3600 AS is_late,
       EXISTS (SELECT 1 FROM c b WHERE b.row_id = a.row_id AND (b.changed_at > a.changed_at
               OR (b.changed_at = a.changed_at AND b.change_id > a.change_id)) AND b.received_at < a.received_at) AS superseded
FROM c a
"""
