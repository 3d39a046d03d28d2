"""Data tests over the SQL models; the rows that fail are kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.sql_models import publish_views
from orderlens.sources import tables, versions

UNIQUE = [("stg_orders", "row_id"), ("stg_orders", "row_hash"), ("stg_products", "product_id"), ("stg_customers", "customer_id")]
NOT_NULL = ["order_id", "order_date", "customer_id", "product_id"]
REVENUE_MARTS = ["mart_regional_performance", "mart_product_performance", "mart_segment_analysis", "mart_state_performance"]

TESTS = (
    [(view, column, "unique") for view, column in UNIQUE]
    + [("stg_orders", column, "not_null") for column in NOT_NULL]
    + [("stg_orders", "state", "relationships"), ("stg_orders", "ship_days", "not_negative")]
    + [(view, "total_revenue", "same_total") for view in REVENUE_MARTS]
)
TEST_KEYS = ["view_name", "column_name", "test"]


def _failing(rows: DataFrame, view: str, column: str, test: str) -> DataFrame:
    """Failing rows of one test, each as JSON."""
    return rows.select(F.lit(view).alias("view_name"), F.lit(column).alias("column_name"), F.lit(test).alias("test"), F.to_json(F.struct("*")).alias("row"))


def repeated_values(view: DataFrame, column: str) -> DataFrame:
    """Values found on several rows, and on how many."""
    return view.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def failing_orders(orders: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Staged lines that fail a test of single rows, once for each such test; one pass answers them all."""
    known = state_codes.select(F.col("state_name").alias("known_state")).distinct()
    failed = {(column, "not_null"): F.col(column).isNull() for column in NOT_NULL}
    failed["state", "relationships"] = F.col("state").isNotNull() & F.col("known_state").isNull()
    failed["ship_days", "not_negative"] = F.col("ship_days") < 0
    tests = [F.when(fails, F.struct(F.lit(column).alias("column_name"), F.lit(test).alias("test"))) for (column, test), fails in failed.items()]
    row = F.to_json(F.struct(*[orders[c] for c in orders.columns])).alias("row")
    found = orders.join(known, F.col("state") == F.col("known_state"), "left").withColumn("failed", F.array_compact(F.array(*tests)))
    return found.where(F.size("failed") > 0).select(F.lit("stg_orders").alias("view_name"), F.inline("failed"), row).select(*TEST_KEYS, "row")


def different_total(mart: DataFrame, kpis: DataFrame) -> DataFrame:
    """The mart's revenue beside that of the headline figures, if they differ."""
    totals = mart.agg(F.sum("total_revenue").alias("total")).withColumn("expected", kpis.select("total_revenue").scalar())
    return totals.where(~F.col("total").eqNullSafe(F.col("expected")))


def run_model_tests(spark: SparkSession, views: dict[str, DataFrame], state_codes: DataFrame, address: str) -> DataFrame:
    """Replace the failing rows stored at ``address``, a folder for each test, and count them."""
    failing = [_failing(repeated_values(views[view], column), view, column, "unique") for view, column in UNIQUE]
    failing.append(failing_orders(views["stg_orders"], state_codes))
    failing += [_failing(different_total(views[view], views["mart_exec_kpis"]), view, "total_revenue", "same_total") for view in REVENUE_MARTS]
    version = versions.new_version(spark, address)
    rows = reduce(DataFrame.unionByName, failing)
    rows.write.partitionBy(*TEST_KEYS).parquet(version)
    versions.publish(spark, version)
    counts = spark.read.schema(rows.schema).parquet(version).groupBy(*TEST_KEYS).agg(F.count(F.lit(1)).alias("n"))
    tests = spark.createDataFrame(TESTS, "view_name string, column_name string, test string")
    failures = F.coalesce("n", F.lit(0))
    return tests.join(counts, TEST_KEYS, "left").select(*TEST_KEYS, failures.alias("failures"), (failures == 0).alias("passed"))


def sql_models_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test the SQL models of the order lines, keep the failing rows and report each test."""
    views = publish_views(tables.order_lines(spark, base_dir))
    return run_model_tests(spark, views, tables.state_codes(spark, base_dir), versions.address_of(spark, base_dir, "sql_models_test"))


def _unique_sql(view: str, column: str) -> str:
    return f"SELECT '{view}', '{column}', 'unique', count(*) AS n FROM (SELECT {column} FROM {view} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"


def _rows_sql(column: str, test: str, fails: str) -> str:
    return f"SELECT 'stg_orders', '{column}', '{test}', count(*) FILTER ({fails}) FROM stg_orders"


def _total_sql(view: str) -> str:
    differs = f"(SELECT sum(total_revenue) FROM {view}) IS DISTINCT FROM (SELECT total_revenue FROM mart_exec_kpis)"
    return f"SELECT '{view}', 'total_revenue', 'same_total', CAST({differs} AS INTEGER)"


#: Over views with the names of the SQL models.
SQL_MODELS_TEST_SQL = " UNION ALL ".join(
    [_unique_sql(*found) for found in UNIQUE]
    + [_rows_sql(column, "not_null", f"{column} IS NULL") for column in NOT_NULL]
    + [_rows_sql("state", "relationships", "state NOT IN (SELECT state_name FROM state_codes)"), _rows_sql("ship_days", "not_negative", "ship_days < 0")]
    + [_total_sql(view) for view in REVENUE_MARTS]
)
