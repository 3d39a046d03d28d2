"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from orderlens.llm import simhash


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(marks: dict[int, int], distance: int) -> dict[int, int]:
    lowest = {d: d for d in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= distance and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


def texts(rng: random.Random) -> list[tuple[int, str | None]]:
    words = ["".join(rng.choices("abcdeé", k=5)) for _ in range(500)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n\t"), (3, "One"), (4, "one"), (5, "one two three")]
    for n in range(30):
        base = rng.choices(words, k=rng.choice([3, 40, 300]))
        for k in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            if k:
                copy[rng.randrange(len(copy))] = rng.choice(words).upper()
            rows.append((100 + 10 * n + k, " ".join(copy)))
    return rows


def test_groups_match_brute_force(make_docs):
    rows = texts(random.Random(5))
    found = {r.doc_id: r for r in simhash.near_duplicates(make_docs(rows, ("fingerprint", "group", "block"))).collect()}
    marks = {d: slow_fingerprint(t) for d, t in rows}
    assert {d: r.fingerprint for d, r in found.items()} == {d: f"{m:016x}" for d, m in marks.items()}
    assert {d: r.component_id for d, r in found.items()} == slow_groups(marks, 4)


def test_links_join_every_near_pair(spark):
    rng = random.Random(11)
    codes = {rng.getrandbits(64) for _ in range(60)}
    for code in list(codes)[:25]:
        for _ in range(6):
            code ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 3, 4, 5])))
            codes.add(code)
    signed = {c - (c >> 63 << 64): c for c in codes}
    rows = spark.createDataFrame([(c,) for c in signed], "fingerprint long").repartition(5)
    found = [(r.src, r.dst) for r in simhash.links(rows, 4).collect()]
    lowest, before = {c: c for c in signed}, None
    while lowest != before:
        before = dict(lowest)
        for a, b in found:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert lowest == slow_groups(signed, 4)


def test_trie_join_works_on_parts_of_the_pairs(monkeypatch):
    rng = np.random.default_rng(3)
    codes = np.unique(rng.integers(0, 1 << 9, 300, np.uint64))
    whole = simhash.joined_trie(codes, np.array([0]), 0, 1)
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 7)
    assert (simhash.joined_trie(codes, np.array([0]), 0, 1) == whole).all()
    assert (np.diff(whole) == 0).any()


def test_one_document_of_each_group_stays(make_docs):
    long = " ".join(f"word{i}" for i in range(200))
    rows = [(7, long), (3, long), (3, long), (9, long + " more"), (None, long), (4, "other text"), (None, "no id"), (5, None), (6, "")]
    kept = simhash.drop_near_duplicates(make_docs(rows, ("key", "kept", "row")))
    assert kept.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "no id"), (3, long), (4, "other text"), (5, None)]


def test_empty_table(make_docs):
    docs = make_docs([])
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0
