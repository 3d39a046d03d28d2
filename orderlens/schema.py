"""Canonical order-line schema shared by every source and operator."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 raw order-line columns in export order: (CSV header, canonical name, Spark type).
LINE_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("Row ID", "row_id", T.LongType()),
    ("Order ID", "order_id", T.StringType()),
    ("Order Date", "order_date", T.DateType()),
    ("Ship Date", "ship_date", T.DateType()),
    ("Ship Mode", "ship_mode", T.StringType()),
    ("Customer ID", "customer_id", T.StringType()),
    ("Customer Name", "customer_name", T.StringType()),
    ("Segment", "segment", T.StringType()),
    ("Country", "country", T.StringType()),
    ("City", "city", T.StringType()),
    ("State", "state", T.StringType()),
    ("Postal Code", "postal_code", T.StringType()),
    ("Region", "region", T.StringType()),
    ("Product ID", "product_id", T.StringType()),
    ("Category", "category", T.StringType()),
    ("Sub-Category", "sub_category", T.StringType()),
    ("Product Name", "product_name", T.StringType()),
    ("Sales", "sales", T.DoubleType()),
    ("Quantity", "quantity", T.IntegerType()),
    ("Discount", "discount", T.DoubleType()),
    ("Profit", "profit", T.DoubleType()),
]

LINE_COLUMNS: list[str] = [name for _, name, _ in LINE_FIELDS]
CSV_HEADER_NAMES: list[str] = [header for header, _, _ in LINE_FIELDS]
CSV_HEADER_LINE: str = ",".join(CSV_HEADER_NAMES)
TEXT_COLUMNS: list[str] = [n for _, n, t in LINE_FIELDS if isinstance(t, T.StringType)]
DOUBLE_COLUMNS: list[str] = [n for _, n, t in LINE_FIELDS if isinstance(t, T.DoubleType)]

LINE_SCHEMA = T.StructType([T.StructField(n, t, n != "row_id") for _, n, t in LINE_FIELDS])

# The five dashboard filter dimensions: (filter_sets list column, line column).
FILTER_DIMENSIONS: list[tuple[str, str]] = [
    ("years", "order_year"),
    ("regions", "region"),
    ("categories", "category"),
    ("segments", "segment"),
    ("ship_modes", "ship_mode"),
]
