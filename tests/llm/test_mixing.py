"""Mixing: targets against a step-by-step sharing, sizes against a regular expression."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from orderlens.llm import mixing


def slow_targets(sizes: dict, weights: dict, most: int) -> dict:
    total, target, free = sum(sizes.values()), {}, set(sizes)
    while free:
        rate = (total - sum(target.values())) / sum(weights[s] for s in free)
        over = {s for s in free if rate * weights[s] > most * sizes[s]}
        target |= {s: most * sizes[s] for s in over} if over else {s: rate * weights[s] for s in free}
        free = free - over if over else set()
    return target


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    share = {"a": 300, "b": 3, "Z": 40, "é": 5, None: 20, "c": 1}
    texts = {}
    for source, n in share.items():
        for _ in range(n):
            texts[len(texts)] = (" \t".join("w" * rng.randrange(1, 4) for _ in range(rng.randrange(1, 60))), source)
    out = [(i, text, "en", source, 0) for i, (text, source) in texts.items()]
    return [*out, (None, "no id here", None, "a", None), (9001, None, None, "a", None), (9002, " \n ", None, "b", None)]


def test_sources_meet_their_targets(make_docs, rows, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 30)
    docs = make_docs(rows, ("size", "target", "block", "of"))
    found = mixing.mix(docs).collect()
    assert sorted((r.doc_id or -1) for r in found) == sorted((r[0] or -1) for r in rows)
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    source = {r[0]: r[3] for r in rows}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for i, n in size.items():
        sizes[source[i]] += n
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    expected = slow_targets(sizes, {s: n % 3 + 1 for n, s in enumerate(names)}, 3)
    for r in found:
        assert r["size"] == size[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert r.taken <= 3 * r["size"] and len(r.times) * r["size"] == r.taken
        assert r.target == pytest.approx(expected[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    for s, words in taken.items():
        assert abs(words - expected[s]) <= max(1, 0.01 * expected[s]) or len([i for i in source.values() if i == s]) < 10
    first = [r.times[0] for r in found if r.times]
    assert first == sorted(first) and all(0 <= t <= 1 for r in found for t in r.times)
    assert found == mixing.mix(docs.repartition(7)).collect()


@pytest.mark.parametrize("long", [(30_000,), (30_000, 24_000, 15_000, 9_000)])
def test_long_documents_leave_no_gap(make_docs, long):
    docs = make_docs([(n, "w " * size, "en", "ab"[n % 2], 0) for n, size in enumerate([50] * 2000 + [size for size in long for _ in "ab"])])
    found = mixing.mix(docs, curriculum=((1.0, 1.0), (2.0, 2.0))).collect()
    for side in (0, 1):
        own = [r for r in found if r.doc_id % 2 == side]
        assert 0 <= own[0].target - sum(r.taken for r in own) < 50
        # At even weights each document is due when the words before it have been given.
        before = 0
        for time, size in sorted((t, r["size"]) for r in own for t in r.times if side == 0):
            assert time == pytest.approx(before / own[0].target)
            before += size


def test_schedule_decides_when(make_docs):
    docs = make_docs([(n, "one two", "en", "ab"[n % 2], 0) for n in range(400)])
    early = mixing.mix(docs, curriculum=((3.0, 1.0), (1.0, 3.0))).collect()
    halves = [sum(t < 0.5 for r in early if r.doc_id % 2 == side for t in r.times) for side in (0, 1)]
    assert halves == [150, 50]


def test_documents_in_training_order(make_docs, rows):
    docs = make_docs(rows, ("time", "key"))
    mixed = mixing.mix(docs)
    read = mixing.in_training_order(docs, mixed)
    assert read.columns == docs.columns
    assert read.count() == sum(len(r.times) for r in mixed.collect())


def test_empty_table(make_docs):
    assert mixing.mix(make_docs([])).count() == 0
