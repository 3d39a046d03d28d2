"""The two line forms every product starts from.

* Fact lines (ETL and dashboard): every raw row, text stripped of surrounding white
  space with case kept, NaN read as null.
* Staged lines (SQL models): rows with sales and quantity present, text exactly as
  given, sales and profit rounded to cents and discount to four places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.measures import nan_to_null, ship_days, to_cents
from orderlens.functions.text import strip_ws


def fact_lines(raw: DataFrame) -> DataFrame:
    """Strip every text column and turn NaN into null; rows and order are unchanged."""
    cols = []
    for field in raw.schema.fields:
        if isinstance(field.dataType, T.StringType):
            cols.append(strip_ws(field.name).alias(field.name))
        elif isinstance(field.dataType, T.DoubleType):
            cols.append(nan_to_null(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return raw.select(*cols)


def row_hash() -> F.Column:
    """Lowercase hex MD5 of order_id, product_id and the ``yyyy-MM-dd`` order date,
    concatenated without a separator, a null part taken as empty text."""
    return F.md5(
        F.concat_ws(
            "",
            F.col("order_id"),
            F.col("product_id"),
            F.date_format("order_date", "yyyy-MM-dd"),
        )
    )


def staged_lines(raw: DataFrame) -> DataFrame:
    """Stage raw lines: drop rows missing sales or quantity, money to cents, add
    ``ship_days`` and ``row_hash``.  Nothing is deduplicated."""
    sales, profit = nan_to_null("sales"), nan_to_null("profit")
    kept = raw.where(sales.isNotNull() & F.col("quantity").isNotNull())
    replaced = {
        "sales": to_cents(sales),
        "profit": to_cents(profit),
        "discount": nan_to_null("discount").cast("decimal(10,4)"),
    }
    cols = [replaced.get(c, F.col(c)).alias(c) for c in raw.columns]
    return kept.select(
        *cols,
        ship_days().alias("ship_days"),
        row_hash().alias("row_hash"),
    )


def _duck_strip(col: str) -> str:
    from orderlens.functions.text import WHITESPACE_CHARS

    chars = "||".join(f"chr({ord(ch)})" for ch in WHITESPACE_CHARS)
    return f"trim({col}, {chars})"


def _duck_fact_select() -> str:
    from orderlens.schema import LINE_FIELDS

    parts = []
    for _, name, dtype in LINE_FIELDS:
        if isinstance(dtype, T.StringType):
            parts.append(f"{_duck_strip(name)} AS {name}")
        else:
            parts.append(name)
    return ", ".join(parts)


# DuckDB reference form of the fact lines, over a view named order_lines.
FACT_LINES_SQL = f"SELECT {_duck_fact_select()} FROM order_lines"

# DuckDB reference form of the staged lines, over a view named order_lines.
STAGED_LINES_SQL = """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
       country, city, state, postal_code, region, product_id, category, sub_category, product_name,
       CAST(ROUND(CAST(CAST(sales AS VARCHAR) AS DECIMAL(18,4)), 2) AS DECIMAL(18,2)) AS sales,
       quantity,
       CAST(CAST(discount AS VARCHAR) AS DECIMAL(10,4)) AS discount,
       CAST(ROUND(CAST(CAST(profit AS VARCHAR) AS DECIMAL(18,4)), 2) AS DECIMAL(18,2)) AS profit,
       CAST(date_diff('day', order_date, ship_date) AS INTEGER) AS ship_days,
       md5(coalesce(order_id, '') || coalesce(product_id, '') || coalesce(strftime(order_date, '%Y-%m-%d'), '')) AS row_hash
FROM order_lines
WHERE sales IS NOT NULL AND quantity IS NOT NULL
"""


def duck_round(expr: str, places: int) -> str:
    """DuckDB reference rounding of a double: its written (shortest) value rounded half
    away from zero, the same rule Spark's ``round`` applies."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12)), {places}) AS DOUBLE)"
