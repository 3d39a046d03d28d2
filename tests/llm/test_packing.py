"""Packed sequences: every token in one place, few sequences, ids as the tokenizer gives them."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def odd_texts(rng: random.Random) -> list[str]:
    parts = ["word", "It's", "l'été", "  ", " ", "\n", "\t", " ", "123", "٣٤", "日本語", "🙂", "é", "\x1c", "<|endoftext|>", "--", "'s", "\r\n", "ǅ", "Ⅷ", "​"]
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]


def test_ids_are_those_of_the_tokenizer(tokenizer):
    with open(FILE, encoding="utf-8") as file:
        encode = packing.Encoder(file.read())
    assert encode.ranks
    for text in odd_texts(random.Random(1)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), "<u4").tolist() == ids, text


def test_placing_fills_sequences():
    rng = np.random.default_rng(2)
    lengths = np.sort(rng.integers(1, 513, 4000))[::-1]
    sequence, offset = packing.place(lengths, 512)
    assert sequence.max() + 1 <= -(-lengths.sum() // 512) * 1.01
    check_gapless(zip(sequence.tolist(), offset.tolist(), lengths.tolist(), strict=True), 512)


def check_gapless(places, capacity):
    by_sequence = defaultdict(list)
    for sequence, offset, length in places:
        by_sequence[sequence].append((offset, length))
    for own in by_sequence.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity


def test_every_token_has_its_place(make_docs, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 60)
    rng = random.Random(4)
    rows = [(n, " ".join(rng.choices(["alpha", "beta", "été", "42"], k=rng.choice([0, 3, 40, 500])))) for n in range(200)]
    rows += [(1000, None), (1001, ""), (1002, "x" * 50_000), (None, "no id"), (None, "no id")]
    packed = packing.pack(make_docs(rows, ("group", "piece", "ids")), FILE, capacity=64, with_ids=True).collect()
    check_gapless([(r.sequence_id, r.offset, r.length) for r in packed], 64)
    by_doc = defaultdict(list)
    for r in sorted(packed, key=lambda r: r.piece):
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        by_doc[r.doc_id].append(r)
    assert len(by_doc.pop(None)) == 2
    for doc_id, text in rows[:-2]:
        own = by_doc[doc_id]
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum((r.ids for r in own), []) == ids
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 64 for r in own[1:])
        assert [r.start for r in own] == [sum(q.length for q in own[:n]) for n in range(len(own))]
    assert len({r.sequence_id for r in packed}) <= sum(r.length for r in packed) / 64 * 1.02 + 2


def test_sequences_follow_the_order(make_docs, monkeypatch):
    monkeypatch.setattr(packing, "RANGE_SEQUENCES", 20)
    rng = random.Random(6)
    docs = make_docs([(n, "alpha " * rng.choice([1, 10, 30, 150])) for n in range(2000)]).repartition(5)
    packed = packing.pack(docs, FILE, capacity=64, order=[F.col("doc_id").desc()]).orderBy("sequence_id", "offset").collect()
    check_gapless([(r.sequence_id, r.offset, r.length) for r in packed], 64)
    assert {r.doc_id for r in packed} == set(range(2000))
    # A document is at most a range away from its place.
    total, before = sum(r.length for r in packed), 0
    for r in packed:
        assert abs(before / total - (1999 - r.doc_id) / 2000) < 0.1
        before += r.length
    assert len({r.sequence_id for r in packed}) <= total / 64 * 1.06


def test_empty_table(make_docs):
    assert packing.pack(make_docs([]), FILE).count() == 0
    assert packing.pack(make_docs([]), FILE, order=[F.col("doc_id")]).count() == 0
