"""orderlens: retail order-line analytics on Spark.

The package turns raw order-line extracts into a cleaned sales fact, data-quality
reports, SQL-style staging views and marts, executive reports and dashboard panels.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the same code runs on a laptop or on a cluster.

Layout:

* ``sources``   - reading tables, parsing CSV export lines, storing and reloading the fact
* ``functions`` - shared column builders (text cleaning, measures, rules, tiers)
* ``operators`` - the data products, grouped by family
* ``plans``     - runnable jobs of signature ``(spark, base_dir) -> DataFrame``
* ``streaming`` - Structured Streaming ingest and change-feed jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
