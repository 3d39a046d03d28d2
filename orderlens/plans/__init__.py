"""Runnable jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a folder holding the input tables as ``<name>.parquet``.
"""
