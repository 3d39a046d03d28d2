"""Structured Streaming jobs: export-file ingest and the order-line change feed.

Every job keeps its progress in a checkpoint under the shared folder and writes
each micro-batch idempotently (keyed by batch id or by version), so a restart
after a stop neither loses nor repeats input.
"""
