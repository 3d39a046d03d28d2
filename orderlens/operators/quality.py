"""Data-quality checks over raw order lines: rows are flagged, never removed.

Every check is a single aggregate pass (``count_if`` per rule, null counts per
column), so the cost is one scan plus at most one shuffle for duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.rules import RULE_LABELS, RULE_NAMES, is_anomaly, rule_columns
from orderlens.operators.lines import FACT_LINES_SQL
from orderlens.schema import LINE_COLUMNS

DUPLICATE_KEYS = ["order_id", "product_id"]

SEVERITY_WARNING = "Warning"
SEVERITY_INFO = "Info"
SEVERITY_ANOMALY = "Anomaly"
DUPLICATE_CHECK = "Duplicate Order ID + Product ID"
NULL_CHECK_PREFIX = "Null values — "


def _is_missing(df: DataFrame, name: str) -> F.Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def anomaly_flags(raw: DataFrame) -> DataFrame:
    """One row per input row with the four rule flags and ``is_anomaly``."""
    rules = rule_columns()
    return raw.select("row_id", *[rules[n].alias(n) for n in RULE_NAMES], is_anomaly().alias("is_anomaly"))


ANOMALY_FLAGS_SQL = """
SELECT row_id, coalesce(sales <= 0, false) AS sales_lte_zero,
       coalesce(discount < 0 OR discount > 0.8, false) AS discount_out_of_range,
       coalesce(quantity <= 0, false) AS quantity_lte_zero,
       coalesce(profit > sales, false) AS profit_exceeds_sales,
       coalesce(sales <= 0, false) OR coalesce(discount < 0 OR discount > 0.8, false)
         OR coalesce(quantity <= 0, false) OR coalesce(profit > sales, false) AS is_anomaly
FROM order_lines
"""


def null_profile(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, null_count) for every column with at least one null (NaN counts)."""
    cols = [c for c in (columns or LINE_COLUMNS) if c in raw.columns]
    counts = raw.agg(*[F.count_if(_is_missing(raw, c)).alias(c) for c in cols])
    return (
        counts.unpivot([], cols, "column_name", "null_count")
        .where(F.col("null_count") > 0)
        .select("column_name", F.col("null_count").cast("bigint"))
    )


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count FROM order_lines HAVING count(*) - count({c}) > 0"
    for c in LINE_COLUMNS
)


def duplicate_rows(raw: DataFrame, keys: list[str] = DUPLICATE_KEYS) -> DataFrame:
    """One row: how many rows sit in key groups holding two or more rows (a pair
    counts 2).  Null keys match each other.  A hot key is pre-counted map-side."""
    return (
        raw.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    )


DUPLICATE_ORDER_PRODUCT_SQL = """
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT count(*) AS n FROM order_lines GROUP BY order_id, product_id HAVING count(*) >= 2)
"""


def _rule_counts(raw: DataFrame) -> DataFrame:
    rules = rule_columns()
    cols = [c for c in LINE_COLUMNS if c in raw.columns]
    return raw.agg(
        *[F.count_if(rules[n]).alias(n) for n in RULE_NAMES],
        F.count_if(is_anomaly()).alias("total_anomalies"),
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(_is_missing(raw, c)).alias(f"_null_{c}") for c in cols],
    )


def validation_summary(raw: DataFrame) -> DataFrame:
    """The one-row issues record: null counts per column, duplicate rows, rule counts,
    anomalous rows, total and clean rows."""
    cols = [c for c in LINE_COLUMNS if c in raw.columns]
    counts = _rule_counts(raw)
    null_map = F.map_filter(
        F.create_map(*[x for c in cols for x in (F.lit(c), F.col(f"_null_{c}").cast("bigint"))]),
        lambda k, v: v > 0,
    )
    dup = duplicate_rows(raw).scalar()
    return counts.select(
        null_map.alias("null_counts"),
        dup.alias("duplicate_order_product"),
        *[F.col(n).cast("bigint").alias(n) for n in RULE_NAMES],
        F.col("total_anomalies").cast("bigint"),
        F.col("total_rows").cast("bigint"),
        (F.col("total_rows") - F.col("total_anomalies")).cast("bigint").alias("clean_rows"),
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """One check per row: null checks (Warning) for columns with nulls, then the
    duplicate check (Info) and the four rules (Anomaly), present even at zero."""
    cols = [c for c in LINE_COLUMNS if c in raw.columns]
    counts = _rule_counts(raw)
    dup = duplicate_rows(raw).scalar()
    entries = [
        F.struct(
            F.lit(NULL_CHECK_PREFIX + c).alias("check"),
            F.col(f"_null_{c}").cast("bigint").alias("count"),
            F.lit(SEVERITY_WARNING).alias("severity"),
        )
        for c in cols
    ]
    entries.append(
        F.struct(F.lit(DUPLICATE_CHECK).alias("check"), dup.cast("bigint").alias("count"), F.lit(SEVERITY_INFO).alias("severity"))
    )
    entries += [
        F.struct(F.lit(RULE_LABELS[n]).alias("check"), F.col(n).cast("bigint").alias("count"), F.lit(SEVERITY_ANOMALY).alias("severity"))
        for n in RULE_NAMES
    ]
    return counts.select(F.inline(F.array(*entries))).where(
        (F.col("severity") != SEVERITY_WARNING) | (F.col("count") > 0)
    )


QUALITY_REPORT_SQL = (
    " UNION ALL ".join(
        f"SELECT 'Null values — {c}' AS \"check\", count(*) - count({c}) AS count, 'Warning' AS severity "
        f"FROM order_lines HAVING count(*) - count({c}) > 0"
        for c in LINE_COLUMNS
    )
    + f" UNION ALL SELECT 'Duplicate Order ID + Product ID', ({DUPLICATE_ORDER_PRODUCT_SQL}), 'Info'"
    + " UNION ALL SELECT 'Sales <= 0', count(*) FILTER (WHERE sales <= 0), 'Anomaly' FROM order_lines"
    + " UNION ALL SELECT 'Discount outside 0–0.8', count(*) FILTER (WHERE discount < 0 OR discount > 0.8), 'Anomaly' FROM order_lines"
    + " UNION ALL SELECT 'Quantity <= 0', count(*) FILTER (WHERE quantity <= 0), 'Anomaly' FROM order_lines"
    + " UNION ALL SELECT 'Profit > Sales (impossible margin)', count(*) FILTER (WHERE profit > sales), 'Anomaly' FROM order_lines"
)


def quality_totals(raw: DataFrame) -> DataFrame:
    """Rows loaded, rule hits (a row may count several times), flagged and clean rows."""
    rules = rule_columns()
    hits = None
    for n in RULE_NAMES:
        term = F.count_if(rules[n])
        hits = term if hits is None else hits + term
    return raw.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        hits.cast("bigint").alias("rule_hits"),
        F.count_if(is_anomaly()).alias("flagged_rows"),
    ).select(
        "rows_loaded",
        "rule_hits",
        "flagged_rows",
        (F.col("rows_loaded") - F.col("flagged_rows")).alias("clean_rows"),
    )


QUALITY_TOTALS_SQL = """
SELECT count(*) AS rows_loaded,
       count(*) FILTER (WHERE sales <= 0) + count(*) FILTER (WHERE discount < 0 OR discount > 0.8)
         + count(*) FILTER (WHERE quantity <= 0) + count(*) FILTER (WHERE profit > sales) AS rule_hits,
       count(*) FILTER (WHERE sales <= 0 OR discount < 0 OR discount > 0.8 OR quantity <= 0 OR profit > sales) AS flagged_rows,
       count(*) - count(*) FILTER (WHERE sales <= 0 OR discount < 0 OR discount > 0.8 OR quantity <= 0 OR profit > sales) AS clean_rows
FROM order_lines
"""


def flagged_sample(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` flagged lines with the smallest row_id (a top-k, not a full sort)."""
    return (
        fact.where(is_anomaly())
        .orderBy("row_id")
        .limit(k)
        .select("row_id", "order_id", "product_name", "sales", "profit", "discount", "quantity", F.lit(True).alias("is_anomaly"))
    )


FLAGGED_SAMPLE_SQL = f"""
SELECT row_id, order_id, product_name, sales, profit, discount, quantity, true AS is_anomaly
FROM ({FACT_LINES_SQL})
WHERE sales <= 0 OR discount < 0 OR discount > 0.8 OR quantity <= 0 OR profit > sales
ORDER BY row_id LIMIT 10
"""
