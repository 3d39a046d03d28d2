"""Data products as ``DataFrame -> DataFrame`` functions, grouped by family."""
