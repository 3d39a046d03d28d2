"""Whitespace stripping and title casing."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.functions.text import clean_label, strip_ws


def test_strip_and_title(spark):
    values = ["\tEast\xa0", "  office supplies ", "o'neil x-ray", "SOUTH", None, "3m tape", " "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(strip_ws("v"), clean_label("v")).collect()]
    assert got == [
        ("East", "East"),
        ("office supplies", "Office Supplies"),
        ("o'neil x-ray", "O'Neil X-Ray"),
        ("SOUTH", "South"),
        (None, None),
        ("3m tape", "3M Tape"),
        ("", ""),
    ]


def test_strip_matches_python(spark):
    samples = [" a b　", "\x1cx\x1f", "  y", "z\n\r"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    assert [r[0] for r in df.select(strip_ws("v")).collect()] == [s.strip() for s in samples]
    assert df.select(F.count_if(strip_ws("v").isNull())).collect()[0][0] == 0
