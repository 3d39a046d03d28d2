"""Runs equal those found by trying every period at every place."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import periodic_runs


def every_run(words, least):
    """Stretches that agree with themselves a period later, unless a smaller period does as well."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            shorter = (all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if length >= max(least, 2 * period) and not any(shorter):
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=50), st.integers(1, 9), st.integers(0, 40))
def test_equals_trying_every_period(words, period, first):
    looping = [word if i < first else words[first + (i - first) % period] for i, word in enumerate(words) if i < first or first + period <= len(words)]
    for text in (words, looping, looping + [b"d"] + looping):
        for least in (2, 5, 12):
            assert periodic_runs.find_in(text, least) == every_run(text, least)


def test_texts_collapse_to_the_first_period(make_docs):
    copy = "one two three four five six seven eight nine ten eleven twelve"
    rows = [
        (1, "so " + "we all go home " * 5 + "now"),
        (2, "no no no no no no no no no no no no"),
        (3, copy + " but " + copy),  # found twice, but not in a row
        (4, None),
        (5, " \n\t"),
        (6, "la " * 11),  # one word short
        (6, "la " * 11),
        (None, "a b " * 30_000),
    ]
    found = periodic_runs.find_runs(make_docs(rows, clashing=("runs", "start", "collapsed"))).collect()
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found]
    assert got == [
        (1, [(1, 20, 4)], "so we all go home now"),
        (2, [(0, 12, 1)], "no"),
        (3, [], copy + " but " + copy),
        (4, [], ""),
        (5, [], ""),
        (6, [], " ".join(["la"] * 11)),
        (6, [], " ".join(["la"] * 11)),
        (None, [(0, 60_000, 2)], "a b"),
    ]
    assert periodic_runs.find_runs(make_docs([])).count() == 0
