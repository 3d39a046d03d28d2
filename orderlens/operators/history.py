"""What order lines were at any moment, and how corrections restated earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import order_month
from orderlens.operators.changes import UPSERT, unique_changes
from orderlens.schema import LINE_COLUMNS

_VALUES = [c for c in LINE_COLUMNS if c != "row_id"]
_STATES = ["row_id", "change_id", "op", "changed_at", *_VALUES]

HISTORY_COLUMNS = ["row_id", "version", "valid_from", "valid_to", "is_current", *_VALUES]


def first_states(order_lines: DataFrame) -> DataFrame:
    """The lines before any change, identical repeats once, as states that :func:`with_periods` takes."""
    states = order_lines.select(*LINE_COLUMNS).distinct().withColumns(
        {"op": F.lit(UPSERT), "change_id": F.lit(None).cast("long"), "changed_at": F.lit(None).cast("timestamp_ntz")}
    )
    return states.select(*_STATES)


def with_periods(states: DataFrame) -> DataFrame:
    """Number each line's states in the order of their changes and add when the next one came.

    Deletions stay as states without a number of their own, so that changes that arrive later find their place.
    """
    line = Window.partitionBy("row_id")
    in_order = line.orderBy(F.col("change_id").isNotNull(), "changed_at", "change_id")
    upserts = F.sum(((F.col("op") == UPSERT) & F.col("change_id").isNotNull()).cast("int"))
    first = F.col("change_id").isNull()
    return states.select(
        *_STATES,
        upserts.over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("version"),
        # Several different rows can share a row_id at first; the first change ends them all.
        F.when(first, F.min("changed_at").over(line)).otherwise(F.lead("changed_at").over(in_order)).alias("valid_to"),
    )


def whole_history(order_lines: DataFrame, feed: DataFrame) -> DataFrame:
    """All states of the lines of a table and of the changes to it, as :func:`add_changes` keeps them up to date."""
    return with_periods(first_states(order_lines).unionByName(unique_changes(feed).select(*_STATES)))


def add_changes(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Bring changes into a history, late and repeated ones included.

    Only lines that the feed touches are numbered anew.  The result is the same in however many parts, and in
    whichever order, the changes come.
    """
    new = unique_changes(feed).select(*_STATES)
    touched = new.select("row_id").distinct()
    known = history.join(touched, "row_id", "left_semi")
    unknown = new.join(known.where("change_id is not null").select("change_id"), "change_id", "left_anti")
    return history.join(touched, "row_id", "left_anti").unionByName(with_periods(known.select(*_STATES).unionByName(unknown.select(*_STATES))))


def line_history(history: DataFrame) -> DataFrame:
    """Every version of every line with the time it held."""
    versions = history.where(F.col("op") == UPSERT)
    return versions.withColumnRenamed("changed_at", "valid_from").withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


LINE_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT ON (change_id) * FROM line_changes),
s AS (SELECT *, lead(changed_at) OVER w AS valid_to, count(*) FILTER (op = 'upsert') OVER w AS version FROM c WINDOW w AS (PARTITION BY row_id ORDER BY changed_at, change_id)),
f AS (SELECT row_id, min(changed_at) AS valid_to FROM c GROUP BY 1)
SELECT row_id, 0 AS version, NULL AS valid_from, valid_to, valid_to IS NULL AS is_current, {", ".join(_VALUES)}
FROM (SELECT DISTINCT {", ".join(LINE_COLUMNS)} FROM order_lines) LEFT JOIN f USING (row_id)
UNION ALL
SELECT row_id, version, changed_at, valid_to, valid_to IS NULL, {", ".join(_VALUES)} FROM s WHERE op = 'upsert'
"""


def revenue_restatements(order_lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Each month's revenue before and after every day of changes that touched its lines.

    A day's changes of a line are reduced to the last one before anything is compared.  What a day takes from a
    month and adds to it is summed, and a running total over these few rows gives the month's revenue.  Money is
    added as decimals, so a day ends with exactly what the next one begins with.
    """
    month, money = order_month(), F.coalesce(F.col("sales").try_cast("decimal(28,10)"), F.lit(0).cast("decimal(28,10)"))
    day_ends = (
        unique_changes(feed)
        .groupBy("row_id", F.to_date("changed_at").alias("change_day"))
        .agg(F.max_by(F.struct("op", month.alias("order_month"), money.alias("amount")), F.struct("changed_at", "change_id")).alias("after"))
        .withColumn("before", F.lag("after").over(Window.partitionBy("row_id").orderBy("change_day")))
    )
    base = order_lines.select("row_id", month.alias("order_month"), money.alias("amount"))
    first_days = day_ends.where("before is null").select("row_id", "change_day")

    def side(lines: DataFrame, before: int, after: int) -> DataFrame:
        return lines.select("change_day", "order_month", F.lit(before).alias("before"), F.lit(after).alias("after"), (F.col("amount") * (after - before)).cast("decimal(28,10)").alias("change"))

    sides = (
        side(day_ends.select("change_day", "after.*").where(F.col("op") == UPSERT), 0, 1)
        .unionByName(side(day_ends.select("change_day", "before.*").where(F.col("op") == UPSERT), 1, 0))
        .unionByName(side(base.join(first_days, "row_id"), 1, 0))
    )
    days = sides.groupBy("change_day", "order_month").agg(
        F.sum("before").alias("lines_before"), F.sum("after").alias("lines_after"), F.sum("change").alias("change")
    )
    at_first = base.groupBy(F.col("order_month").alias("month")).agg(F.sum("amount").alias("at_first"))
    so_far = F.sum("change").over(Window.partitionBy("order_month").orderBy("change_day").rowsBetween(Window.unboundedPreceding, 0))
    days = days.withColumn("so_far", so_far).join(at_first, F.col("order_month").eqNullSafe(F.col("month")), "left")
    ends_with = F.coalesce("at_first", F.lit(0)) + F.col("so_far")
    return days.select(
        "change_day",
        "order_month",
        "lines_before",
        "lines_after",
        (ends_with - F.col("change")).cast("double").alias("revenue_before"),
        ends_with.cast("double").alias("revenue_after"),
    )


# Every state of every line with the days it held, summed for each day and month.
REVENUE_RESTATEMENTS_SQL = f"""
WITH h AS (
  SELECT row_id, strftime(order_date, '%Y-%m') AS order_month, sales, NULL::TIMESTAMP AS valid_from,
         (SELECT min(changed_at) FROM line_changes c WHERE c.row_id = o.row_id) AS valid_to FROM order_lines o
  UNION ALL
  SELECT row_id, strftime(order_date, '%Y-%m'), sales, valid_from, valid_to FROM ({LINE_HISTORY_SQL}) WHERE version > 0
),
d AS (SELECT DISTINCT row_id, changed_at::DATE AS change_day FROM line_changes),
held AS (SELECT *, coalesce(valid_from::DATE, DATE '1900-01-01') AS since, coalesce(valid_to::DATE, DATE '2999-01-01') AS until FROM h),
touched AS (
  SELECT change_day, order_month, count(*) FILTER (since < change_day AND until >= change_day) AS lines_before,
         count(*) FILTER (since <= change_day AND until > change_day) AS lines_after
  FROM d JOIN held USING (row_id) GROUP BY 1, 2
),
months AS (SELECT order_month, since, until, sum(sales) AS sales FROM held GROUP BY ALL)
SELECT change_day, t.order_month, lines_before, lines_after,
       coalesce(sum(sales) FILTER (since < change_day AND until >= change_day), 0), coalesce(sum(sales) FILTER (since <= change_day AND until > change_day), 0)
FROM touched t JOIN months m ON t.order_month IS NOT DISTINCT FROM m.order_month
WHERE lines_before > 0 OR lines_after > 0 GROUP BY 1, 2, 3, 4
"""
