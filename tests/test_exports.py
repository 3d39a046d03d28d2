"""Exported files hold every row of each model once and in its order."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from orderlens.plans import exports, sql_models
from orderlens.sources import versions


def test_files_are_in_order(spark, odd_dir):
    exported = exports.marts_csv_export(spark, odd_dir).collect()
    folder = versions.current(spark, versions.address_of(spark, odd_dir, "marts_csv"))
    for name, (_, order_by) in exports.EXPORTS.items():
        model = getattr(sql_models, name)(spark, odd_dir)
        rows = []
        for path in sorted(glob.glob(os.path.join(folder, name, "part-*.csv"))):
            with open(path, encoding="utf-8", newline="") as file:
                rows += csv.DictReader(file)
        as_text = lambda value: "" if value is None else str(value)
        expected = model.select("total_revenue", *order_by).collect()
        assert sorted(tuple(r[c] for c in ("total_revenue", *order_by)) for r in rows) == sorted(tuple(map(as_text, r)) for r in expected)
        kinds = dict(model.dtypes)
        key = lambda r: [(not r[c], int(r[c] or 0) if kinds[c] in ("int", "bigint") else r[c]) for c in order_by]
        assert [key(r) for r in rows] == sorted(map(key, rows))
        own = sorted((r.position, as_text(r.total_revenue)) for r in exported if r.view_name == name)
        assert own == [(n, r["total_revenue"]) for n, r in enumerate(rows, 1)]


@pytest.mark.parametrize("parts", [1, 7])
def test_positions_have_no_gaps(spark, parts):
    ordered = exports.materialize(spark.range(50).repartition(parts).orderBy("id"))
    assert sorted((r.id, r.position) for r in exports.with_position(ordered).collect()) == [(n, n + 1) for n in range(50)]
