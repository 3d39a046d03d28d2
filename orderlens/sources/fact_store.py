"""Storing the sales fact, the reports and the executive summary, and reading them back.

Every function writes to a folder that doesn't exist yet, such as one of a new version (see
``versions``); nothing is written over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_PARTITION = "order_year"

#: Parts that each year is dealt into, so that a year with most of the lines divides too.
YEAR_PARTS = 16


def dealt_by_year(fact: DataFrame) -> DataFrame:
    """The same lines, gathered by order year in partitions of Spark's advisory size.

    A writer sorts all lines of a task by year, in memory.  Tasks that read whole files would hold
    millions of wide lines for that.
    """
    part = F.pmod(F.hash("row_id"), F.lit(YEAR_PARTS))
    return fact.withColumn("_part", part).hint("rebalance", FACT_PARTITION, "_part").drop("_part")


def write_fact(fact: DataFrame, path: str) -> None:
    """Write the fact as Parquet partitioned by order year, so that readers of some years skip the others."""
    dealt_by_year(fact).write.partitionBy(FACT_PARTITION).parquet(path)


def read_fact(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored fact back with ``columns`` in their order, or all of them."""
    df = spark.read.parquet(path)
    df = df.withColumn(FACT_PARTITION, F.col(FACT_PARTITION).cast("int"))
    return df.select(*columns) if columns else df


def write_summary(summary: DataFrame, path: str) -> None:
    """Write the one-row summary document as JSON, keeping null fields."""
    summary.coalesce(1).write.option("ignoreNullFields", "false").json(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read the summary document back."""
    return spark.read.json(path)


def write_report(report: DataFrame, path: str, order_by: list[str], single_file: bool) -> None:
    """Write a report as CSV with a header, sorted; bounded reports go to one file."""
    out = report.orderBy(*[F.asc_nulls_last(c) for c in order_by])
    if single_file:
        out = out.coalesce(1)
    out.write.option("header", "true").option("escape", '"').csv(path)
