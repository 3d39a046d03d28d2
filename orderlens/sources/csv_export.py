"""Parsing raw CSV export files delivered line by line.

Each row of the input is one physical line: ``file_name``, ``line_no`` (1-based)
and ``line`` (ISO-8859-1 bytes without the newline).  Line 1 of a file is the
header.  Parsing is a per-line projection (``decode`` + ``from_csv``), so it
needs no ordering; whole-file rejection is a per-file aggregate of offending
lines followed by an anti-join, so no file's lines are ever gathered into one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import strip_ws
from orderlens.schema import CSV_HEADER_LINE, LINE_FIELDS

ENCODING = "ISO-8859-1"

# Field values read as missing, besides the empty field.
NULL_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "nan", "None"]

# Month/day/year with optional zero padding, e.g. 1/3/2021 or 01/03/2021.
DATE_PATTERN = "M/d/yyyy"
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

REASON_REPEATED_HEADER = "repeated_header"
REASON_BAD_DATE = "bad_date"

_RAW_SCHEMA = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(LINE_FIELDS))])
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def decoded_lines(export: DataFrame) -> DataFrame:
    """Decode each line and drop a trailing carriage return; empty lines are dropped."""
    text = F.regexp_replace(F.decode(F.col("line"), ENCODING), "\r$", "")
    return export.select("file_name", "line_no", text.alias("text")).where(F.col("text") != "")


def _field(i: int) -> Column:
    raw = F.col("f")[f"c{i}"]
    return F.when(raw.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(raw)


def _date_ok(value: Column) -> Column:
    """True when a date field is missing or a real month/day/year date; white space alone is neither."""
    v = strip_ws(value)
    real = v.rlike(DATE_SHAPE) & F.try_to_date(v, DATE_PATTERN).isNotNull()
    return value.isNull() | (value == "") | real


def _typed(value: Column, dtype: T.DataType, trim_text: bool) -> Column:
    if isinstance(dtype, T.StringType):
        return strip_ws(value) if trim_text else value
    if isinstance(dtype, T.DateType):
        return F.try_to_date(strip_ws(value), DATE_PATTERN)
    return strip_ws(value).try_cast(dtype)


def parsed_lines(export: DataFrame, trim_text: bool = True) -> DataFrame:
    """Every data line parsed into the 21 typed columns, with its offence if any.

    Columns: file_name, line_no, the 21 line columns, and ``offence`` (null,
    ``repeated_header`` or ``bad_date``).
    """
    lines = decoded_lines(export)
    is_header = F.col("text") == F.lit(CSV_HEADER_LINE)
    body = lines.where(F.col("line_no") > 1)
    parsed = body.select(
        "file_name",
        "line_no",
        is_header.alias("_header"),
        F.from_csv(F.col("text"), _RAW_SCHEMA.simpleString(), _CSV_OPTIONS).alias("f"),
    )
    fields = {name: _field(i) for i, (_, name, _) in enumerate(LINE_FIELDS)}
    dates_ok = _date_ok(fields["order_date"]) & _date_ok(fields["ship_date"])
    offence = (
        F.when(F.col("_header"), F.lit(REASON_REPEATED_HEADER))
        .when(~dates_ok, F.lit(REASON_BAD_DATE))
        .otherwise(F.lit(None).cast("string"))
    )
    return parsed.select(
        "file_name",
        "line_no",
        *[_typed(fields[name], dtype, trim_text).alias(name) for _, name, dtype in LINE_FIELDS],
        offence.alias("offence"),
    )


def rejected_files(parsed: DataFrame) -> DataFrame:
    """One row per file with an offending line: the first such line and its reason."""
    return (
        parsed.where(F.col("offence").isNotNull())
        .groupBy("file_name")
        .agg(F.min_by(F.struct("line_no", "offence"), F.col("line_no")).alias("first"))
        .select("file_name", F.col("first.line_no").alias("first_bad_line"), F.col("first.offence").alias("reason"))
    )


def accepted_lines(parsed: DataFrame, rejects: DataFrame | None = None) -> DataFrame:
    """Data lines of files without any offending line (repeats kept)."""
    rejects = rejected_files(parsed) if rejects is None else rejects
    good = parsed.join(rejects.select("file_name"), "file_name", "left_anti")
    return good.drop("offence")


def extract_lines(export: DataFrame, trim_text: bool = True, with_file: bool = False) -> DataFrame:
    """Typed order lines of accepted files; text stripped unless ``trim_text`` is False."""
    good = accepted_lines(parsed_lines(export, trim_text))
    cols = [name for _, name, _ in LINE_FIELDS]
    return good.select(*(["file_name"] if with_file else []), *cols)
