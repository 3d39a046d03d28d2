"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize

#: Different values of a range, and so the rows of the largest ranking task.
RANGE_VALUES = 1 << 18


def with_rank(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add the rank of ``value`` within ``group``: descending, ties share the lowest rank, nulls last.

    A row's rank is one more than the number of rows with higher values.  So equal values are
    counted together, sorted over all groups and cut into ranges of a fixed size.  Each task adds up
    the counts of one range, and what lies in the ranges before it is added from their sums.
    """
    rows = materialize(rows)
    counts = rows.groupBy(F.col(group).alias("_group"), F.col(value).alias("_value")).agg(F.count("*").alias("_rows"))
    ranges = rows.count() // RANGE_VALUES + 1
    order = F.desc_nulls_last("_value")
    # Stored, as a range must not change when a lost task is repeated.
    dealt = materialize(counts.repartitionByRange(ranges, "_group", order).withColumn("_range", F.spark_partition_id()))

    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(F.col("_range").alias("_part"), F.col("_group").alias("_whole")).agg(F.sum("_rows").alias("_sum"))
    earlier = F.sum("_sum").over(before.partitionBy("_whole").orderBy("_part"))
    starts = sums.select("_part", "_whole", F.coalesce(earlier, F.lit(0)).alias("_before"))

    higher = F.coalesce(F.sum("_rows").over(before.partitionBy("_range", "_group").orderBy(order)), F.lit(0))
    within = dealt.withColumn("_higher", higher)
    placed = within.join(starts, (F.col("_range") == F.col("_part")) & F.col("_group").eqNullSafe(F.col("_whole")))
    ranks = placed.select("_group", "_value", (F.col("_before") + F.col("_higher") + 1).cast("int").alias(name))
    same = F.col(group).eqNullSafe(F.col("_group")) & F.col(value).eqNullSafe(F.col("_value"))
    return rows.join(ranks, same).drop("_group", "_value")
