"""Quality rules: counts against regular expressions, distances against their definition, verdicts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import quality_rules


def slow_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeats = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    usual = ["the", "of", "and"] * 12 + ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    out = {n: " ".join(rng.choices(usual, k=rng.randrange(60, 400))) + ".\n" for n in range(60)}
    out |= {100: None, 101: "", 102: " \n\t ", 103: "a b c d e f a b c d e", 104: "one\ntwo\n one\none\n\x0b\n\x0b\n", 105: "é# <b>|& ö" * 3}
    out |= {110: "same words again and " * 40, 111: out[1] * 2}
    # Made-up junk: shouting, and a list without common words.
    out |= {120: out[2].upper().replace(" ", "!! "), 121: " | ".join(rng.choices(usual[40:], k=200)), 122: out[3] * 3000}
    return list(out.items())


def test_counts_and_verdicts(make_docs, rows):
    docs = make_docs([*rows, (None, "no id"), (None, "no id")], ("kept", "word"))
    found = quality_rules.judge(docs, quality_rules.learn_references(docs)).collect()
    assert len(found) == len(rows) + 2
    by_doc = {r.doc_id: r for r in found}
    for doc_id, text in rows[:-1]:
        r, expected = by_doc[doc_id], slow_counts(text)
        assert tuple(r)[1:6] == expected, doc_id
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
    assert all(by_doc[n].kept for n in range(60))
    assert not any(by_doc[n].kept for n in range(100, 123) if n in by_doc)
    assert not by_doc[120].base_failed and not by_doc[121].base_failed


def test_references_count_every_word(make_docs, monkeypatch):
    monkeypatch.setattr(quality_rules, "COUNTED_WORDS", 500)
    # "seldom" is common in the whole, but one word among 12,000 in each part of the table.
    texts = [" ".join(f"w{part}x{n}" for n in range(12_000)) + " seldom" for part in range(8)]
    docs = make_docs(list(enumerate(texts)))
    for parts in (1, 8):
        (words,) = quality_rules.learn_references(docs.repartition(parts)).words
        assert words[b"seldom"] == 0


def test_distance():
    p, q = np.array([3.0, 1.0, 0.0]), np.array([0.25, 0.25, 0.5])
    own, middle = p / 4, (p / 4 + q) / 2
    parts = [sum(x * math.log2(x / m) for x, m in zip(s, middle, strict=True) if x) for s in (own, q)]
    assert quality_rules.distance(p, q[None])[0] == pytest.approx(math.sqrt(sum(parts) / 2))
    assert quality_rules.distance(p, own[None])[0] == pytest.approx(0)


def test_empty_table(make_docs):
    references = quality_rules.learn_references(make_docs([]))
    assert quality_rules.judge(make_docs([]), references).count() == 0
    assert quality_rules.judge(make_docs([(1, "word " * 9 + "a b c d")]), references).first().word_distance is None
