"""Exact quantiles without gathering every distinct value into one task.

Spark's exact ``percentile`` merges a map of every distinct value in a single task.  The
linearly interpolated quantile only needs the values at two ranks, so it is found by
selection: a sketch proposes values around the wanted rank, one pass counts the values below
and equal to each, and the search goes on between the two that enclose the rank.  A value
shared by many rows ends the search as soon as it is proposed.  Every step is a distributed
aggregate of one row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def value_at(values: DataFrame, rank: int, count: int, accuracy: int) -> tuple[float, int]:
    """The value at ``rank`` (from 0) of the ascending ``v``, and how many values are up to it."""
    below, inside, subset = 0, count, values
    while True:
        place = (rank - below + 0.5) / inside
        around = [min(1.0, max(0.0, place + step / accuracy)) for step in (-2, 0, 2)]
        proposed = sorted(set(subset.agg(F.percentile_approx("v", around, accuracy)).first()[0]))
        counted = [c for v in proposed for c in (F.count_if(F.col("v") < v), F.count_if(F.col("v") == v))]
        counts = subset.agg(*counted).first()
        low, high, start, end = None, None, below, below + inside
        for v, less, equal in zip(proposed, counts[::2], counts[1::2], strict=True):
            if below + less <= rank < below + less + equal:
                return v, below + less + equal
            if rank >= below + less + equal:
                low, start = v, below + less + equal
            elif high is None:
                high, end = v, below + less
        subset = subset.where((F.lit(True) if low is None else F.col("v") > low) & (F.lit(True) if high is None else F.col("v") < high))
        below, inside = start, end - start


def exact_quantile(df: DataFrame, col: str, q: float, accuracy: int = SKETCH_ACCURACY) -> float | None:
    """The ``q`` quantile of the non-null values of ``col``, linearly interpolated at
    position ``q * (n - 1)`` of the ascending values; None when there are no values."""
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    count = values.count()
    if count == 0:
        return None
    position = q * (count - 1)
    rank = math.floor(position)
    first, up_to = value_at(values, rank, count, accuracy)
    if position == rank or rank + 1 < up_to:
        return first
    following = values.where(F.col("v") > first).agg(F.min("v")).first()[0]
    return first + (following - first) * (position - rank)
