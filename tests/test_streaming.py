"""Streaming jobs: results equal the batch forms, and restarts neither lose nor repeat."""

from __future__ import annotations

import tempfile
from datetime import timedelta

from pyspark.sql import functions as F

from orderlens.operators import changes
from orderlens.sources import csv_export, tables
from orderlens.streaming import change_feed, export_ingest
from tests.compare import assert_rows_match, duck_connection


def _fresh():
    return tempfile.mkdtemp(prefix="orderlens-stream-")


def test_export_ingest_restart(spark, sf001):
    out = _fresh()
    export_ingest.run_until_caught_up(export_ingest.start_ingest(spark, sf001, out))
    first = [tuple(r) for r in export_ingest.ingested_lines(spark, out).collect()]
    export_ingest.run_until_caught_up(export_ingest.start_ingest(spark, sf001, out))
    second = [tuple(r) for r in export_ingest.ingested_lines(spark, out).collect()]
    assert_rows_match(second, first)
    batch = csv_export.extract_lines(tables.export_lines(spark, sf001), with_file=True)
    assert_rows_match(first, [tuple(r) for r in batch.collect()])
    assert export_ingest.rejected_files(spark, out).count() >= 1


def test_export_ingest_takes_later_deliveries(spark, sf001):
    source, out = _fresh(), _fresh()
    export = tables.export_lines(spark, sf001)
    early = "hash(file_name) % 2 = 0"
    _deliver(export.where(early).repartition(3), source, "export_lines.parquet")
    export_ingest.run_until_caught_up(export_ingest.start_ingest(spark, source, out))
    before = export_ingest.ingested_lines(spark, out).count()
    _deliver(export.where(f"not {early}"), source, "export_lines.parquet-2")
    export_ingest.run_until_caught_up(export_ingest.start_ingest(spark, source, out))
    got = [tuple(r) for r in export_ingest.ingested_lines(spark, out).collect()]
    assert 0 < before < len(got)
    assert_rows_match(got, [tuple(r) for r in csv_export.extract_lines(export, with_file=True).collect()])


def _deliver(df, folder: str, name: str) -> None:
    df.write.parquet(f"{folder}/{name}")


def _lines(spark, out):
    return [tuple(r) for r in change_feed.current_lines(spark, out).collect()]


def test_changes_over_several_deliveries(spark, sf001, monkeypatch):
    """Later deliveries after a restart, late changes in a later batch, and a batch stopped midway."""
    monkeypatch.setattr(change_feed, "MERGED_SETS", 2)
    source, out = _fresh(), _fresh()
    order_lines, feed = tables.order_lines(spark, sf001), tables.line_changes(spark, sf001)
    _deliver(order_lines, source, "order_lines.parquet")
    # The newest changes come first, so the second delivery is late as a whole.
    _deliver(feed.where("change_id % 2 = 0").repartition(5), source, "line_changes.parquet")
    change_feed.run_until_caught_up(change_feed.start_upsert(spark, source, out, batch_bytes=1))
    assert {(0, 1), (0, 3), (4, 4)} <= set(change_feed.complete(spark, f"{out}/changes"))
    half = changes.merge_changes(order_lines, feed.where("change_id % 2 = 0"))
    assert_rows_match(_lines(spark, out), [tuple(r) for r in half.collect()])
    # A batch that was stopped midway leaves files, but no mark of being complete.
    started = f"{out}/changes/batch={max(change_feed.complete(spark, out + '/changes'))[1] + 1}"
    feed.limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(started)
    assert_rows_match(_lines(spark, out), [tuple(r) for r in half.collect()])
    _deliver(feed.where("change_id % 2 = 1 or change_id % 5 = 0"), source, "line_changes.parquet-2")
    change_feed.run_until_caught_up(change_feed.start_upsert(spark, source, out))
    whole = [tuple(r) for r in changes.merge_changes(order_lines, feed).collect()]
    assert_rows_match(_lines(spark, out), whole)
    change_feed.apply_batch(feed, 99, out)
    assert_rows_match(_lines(spark, out), whole)


def test_many_files_take_one_batch_and_few_changes_no_copy(spark, sf001, monkeypatch):
    source, out = _fresh(), _fresh()
    order_lines, feed = tables.order_lines(spark, sf001), tables.line_changes(spark, sf001).limit(200)
    _deliver(order_lines, source, "order_lines.parquet")
    _deliver(feed.repartition(40), source, "line_changes.parquet")
    change_feed.run_until_caught_up(change_feed.start_upsert(spark, source, out))
    assert list(change_feed.complete(spark, f"{out}/changes")) == [(0, 0)]
    assert list(change_feed.complete(spark, f"{out}/copies")) == [(-1, -1)]
    monkeypatch.setattr(change_feed, "FOLD_SHARE", 0.01)
    change_feed.apply_batch(tables.line_changes(spark, sf001), 1, out)
    assert (1, 1) in change_feed.complete(spark, f"{out}/copies")
    whole = changes.merge_changes(order_lines, tables.line_changes(spark, sf001))
    assert_rows_match(_lines(spark, out), [tuple(r) for r in whole.collect()])


def test_sets_that_hold_the_changes_after_a_batch(monkeypatch):
    spans = [(n, n) for n in range(23)] + [(0, 9), (13, 19), (10, 19)]
    monkeypatch.setattr(change_feed, "complete", lambda *_: {span: str(span) for span in spans})
    assert set(change_feed.changes_after(None, "", -1)) == {(0, 9), (10, 19), (20, 20), (21, 21), (22, 22)}
    assert set(change_feed.changes_after(None, "", 20)) == {(21, 21), (22, 22)}


def test_hourly_counts_after_a_restart(spark, sf001):
    """A second delivery that repeats messages of the first adds only what is new."""
    source, out = _fresh(), _fresh()
    feed = tables.line_changes(spark, sf001)
    middle = feed.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    newest = feed.where(F.col("received_at") <= middle).agg(F.max("changed_at")).first()[0]
    start = lambda: change_feed.start_hourly_counts(spark, source, out, state_partitions=4)
    _deliver(feed.where(F.col("received_at") <= middle), source, "line_changes.parquet")
    change_feed.run_until_caught_up(start())
    again = (F.col("received_at") > middle) | (F.col("changed_at") > newest - timedelta(hours=1))
    _deliver(feed.where(again), source, "line_changes.parquet-2")
    change_feed.run_until_caught_up(start())
    found = {(r.window_start, r.op): r.changes for r in change_feed.hourly_counts(spark, out).collect()}
    hour = F.date_trunc("hour", "changed_at").cast("timestamp_ntz").alias("hour")
    late = (F.col("received_at") > middle) & (F.col("changed_at") < newest - timedelta(hours=2))
    counts = feed.groupBy(hour, "op").agg(
        F.countDistinct("change_id").alias("most"), F.countDistinct(F.when(~late, F.col("change_id"))).alias("least")
    )
    for row in counts.collect():
        assert row.least <= found.get((row.hour, row.op), 0) <= row.most


def test_hourly_counts(spark, sf001):
    out = _fresh()
    change_feed.run_until_caught_up(change_feed.start_hourly_counts(spark, sf001, out, state_partitions=4))
    got = [tuple(r) for r in change_feed.hourly_counts(spark, out).collect()]
    con = duck_connection(sf001)
    expected = con.execute(
        "SELECT date_trunc('hour', changed_at), op, count(DISTINCT change_id) FROM line_changes GROUP BY 1, 2"
    ).fetchall()
    assert_rows_match(got, expected)
