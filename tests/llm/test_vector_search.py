"""Vector search against the scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from orderlens.llm import vector_search


def slow_best(rows, query_ids, k):
    whole = {n: (i, np.floor(256 * np.array(v, np.float64)).astype(int)) for n, (i, v) in enumerate(rows) if i is not None and v is not None and np.isfinite([x if x is not None else np.nan for x in v]).all()}
    out = []
    for q in query_ids:
        own = next((v for i, v in whole.values() if i == q), None)
        if own is None:
            continue
        scores = sorted((-int(own @ v), i) for i, v in whole.values() if i != q)[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 70])
def test_best_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "INDEX_PART", 50)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 9)
    rng = np.random.default_rng(4)
    rows = [(n, v.tolist()) for n, v in enumerate(rng.normal(0, 0.15, (400, 16)).astype(np.float32))]
    rows += [(1000 + n, rows[20][1]) for n in range(30)] + [(2000, rows[40][1])] * 2  # ties and repeated rows
    rows += [(3000, None), (3020, [None] * 16), (3040, [float("nan")] * 16), (3060, [float("inf")] * 16), (None, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("c", vector_search.F.lit("clash"))
    vectors = table.select("vec_id", vector_search.whole_numbers(table.embedding).alias("vector"), "c")
    found = vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, 5)
    ids = sorted({i for i, _ in rows if i is not None and i % 20 == 0})
    assert sorted(map(tuple, found.collect())) == slow_best(rows, ids, 5)


def test_few_candidates_and_empty_tables(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [3]), (3, [])], "vec_id long, vector array<long>")
    found = vector_search.top_k(vectors.where("vec_id = 1"), vectors, 5)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 3), (1, 2, 3, 0)]
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_reads_fewer_postings_than_there_are():
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * rng.normal(0, 0.125, (1000, 64))).astype(np.int64)
    queries = vectors[:20] + rng.integers(-9, 9, (20, 64))
    index = vector_search.segments(vectors)
    postings = sum(int(segment.postings.sum()) for segment in index)
    assert postings == np.count_nonzero(vectors)
    scores = vectors @ queries.T
    floor = np.full(20, -np.inf)
    for _ in range(2):
        j, i, read = vector_search.possible_members(queries.astype(float), index, 1000, 1, floor)
        assert {(n, int(scores[:, n].argmax())) for n in range(20)} <= set(zip(i.tolist(), j.tolist(), strict=True))
        assert read < 0.9 * postings
        floor = scores.max(0).astype(float)
    assert vector_search.possible_members(queries.astype(float), index, 1000, 1, floor + 1e9)[2] < 0.1 * postings
