"""Change-feed merge and audit against a brute-force Python model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from orderlens.operators import changes
from orderlens.schema import LINE_COLUMNS, LINE_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def _line(row_id, sales):
    return (row_id, f"O{row_id}", dt.date(2021, 1, 1), dt.date(2021, 1, 2), "Ground", "C", "N", "Consumer",
            "Norland", "X", "Y", "00001", "East", "P", "F", "S", "Name", sales, 1, 0.0, 1.0)


def _change(change_id, row_id, op, changed_min, received_min, sales=None):
    line = _line(row_id, sales)[1:] if op == "upsert" else (None,) * (len(LINE_COLUMNS) - 1)
    return (change_id, row_id, op, T0 + dt.timedelta(minutes=changed_min), T0 + dt.timedelta(minutes=received_min), *line)


CHANGE_SCHEMA = T.StructType(
    [T.StructField("change_id", T.LongType()), T.StructField("row_id", T.LongType()), T.StructField("op", T.StringType()),
     T.StructField("changed_at", T.TimestampNTZType()), T.StructField("received_at", T.TimestampNTZType())]
    + [f for f in LINE_SCHEMA.fields if f.name != "row_id"]
)

BASE = [_line(1, 10.0), _line(1, 10.0), _line(2, 20.0), _line(3, 30.0), _line(4, 40.0)]
FEED = [
    _change(1, 1, "upsert", 10, 11, 11.0),
    _change(2, 1, "upsert", 20, 200, 12.0),   # newest for row 1 but arrives late
    _change(3, 1, "upsert", 15, 30, 13.0),    # older, arrived before the newest: superseded later
    _change(3, 1, "upsert", 15, 30, 13.0),    # redelivered copy
    _change(4, 2, "delete", 5, 6),
    _change(5, 3, "upsert", 7, 8, 31.0),
    _change(6, 3, "upsert", 7, 9, 32.0),      # same changed_at: larger change_id wins
    _change(7, 9, "upsert", 1, 2, 90.0),      # new line
    _change(8, 9, "delete", 0, 300),          # older delete, arrives late: ignored
]


def brute_force_merge():
    latest = {}
    seen = set()
    for c in FEED:
        if c[0] in seen:
            continue
        seen.add(c[0])
        key = (c[3], c[0])
        if c[1] not in latest or key > latest[c[1]][0]:
            latest[c[1]] = (key, c)
    out = {r[0]: r for r in BASE}
    for row_id, (_, c) in latest.items():
        if c[2] == "delete":
            out.pop(row_id, None)
        else:
            out[row_id] = (row_id, *c[5:])
    return sorted(out.values())


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame(BASE, LINE_SCHEMA), spark.createDataFrame(FEED, CHANGE_SCHEMA)


def test_merge_matches_brute_force(frames):
    base, feed = frames
    got = sorted(tuple(r) for r in changes.merge_changes(base, feed).collect())
    assert got == brute_force_merge()
    assert {r[0]: r[17] for r in got} == {1: 12.0, 3: 32.0, 4: 40.0, 9: 90.0}


def test_merge_is_repeatable(frames):
    base, feed = frames
    first = sorted(tuple(r) for r in changes.merge_changes(base, feed).collect())
    again = sorted(tuple(r) for r in changes.merge_changes(base, feed.union(feed)).collect())
    assert first == again


def test_late_change_audit(frames):
    _, feed = frames
    got = {r.change_id: r for r in changes.late_change_audit(feed).collect()}
    assert len(got) == 8
    assert got[3].superseded is False and got[1].superseded is False
    assert got[8].superseded is True  # row 9's newer upsert arrived at minute 2
    assert got[2].delay_seconds == 180 * 60 and got[2].is_late
    assert got[1].delay_seconds == 60 and not got[1].is_late
