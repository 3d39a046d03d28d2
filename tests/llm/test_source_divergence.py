"""Distances between sources equal the reference SQL, and equal counts are priced once."""

from __future__ import annotations

import os

import numpy as np
import pytest

from orderlens.llm import queries, source_divergence
from tests.compare import compare_with_sql, duck_connection


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", 1 << 14)  # several blocks, as in a large corpus
    base = os.path.join(data_root, folder)
    compare_with_sql(queries.source_differences(spark, base), duck_connection(base), source_divergence.SOURCE_DIVERGENCE_SQL)


def test_sources_without_terms_and_odd_rows(make_docs):
    rows = [(n, "Tea tea, milk2milk", "en", "shop", 0) for n in range(3)]
    rows += [(9, None, "en", None, 0), (None, "tea", "en", "shop", 0), (4, "12", None, "a", 0), (5, "", None, "b", 0)]
    found = source_divergence.compare_sources(make_docs(rows, clashing=("term", "n", "value"))).collect()
    got = {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in found}
    # 13 occurrences of two terms: 7 times tea, 6 times milk; the other source has half a share of each.
    tea, milk, half = 1 + 8 * 10**9 // 15, 1 + 7 * 10**9 // 15, 1 + 10**9 // 2
    assert got == {
        ("en", "shop", "pair", ""): ((tea - half) ** 2 // half + (milk - half) ** 2 // half, 1),
        ("en", "", "pair", "shop"): ((half - tea) ** 2 // tea + (half - milk) ** 2 // milk, 1),
        ("", "a", "pair", "b"): (0, 1),
        ("", "b", "pair", "a"): (0, 1),
    }
    assert source_divergence.compare_sources(make_docs([])).count() == 0


def test_equal_subtrees_are_one_node():
    counts = np.zeros((3, 1 << 12), np.int64)
    counts[1:, :4] = [[1, 2, 3, 4], [1, 2, 3, 5]]
    trees = source_divergence.SharedTrees(counts)
    assert sum(level.shape[1] for level in trees.children) < 40
    one, other, times = trees.pairs_of_counts(0, 2)
    assert sorted(zip(one, other, times)) == [(0, 0, 4092), (0, 1, 1), (0, 2, 1), (0, 3, 1), (0, 5, 1)]
    one, other, times = trees.pairs_of_counts(1, 2)
    assert sorted(zip(one, other, times)) == [(0, 0, 4092), (1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 5, 1)]


def test_shares_are_exact_for_large_counts():
    count, total = np.array([0, 5, 10**15, 3 * 10**15]), 4 * 10**15 + 7
    assert source_divergence.shares(count, total).tolist() == [1 + 10**9 * (int(n) + 1) // total for n in count]
