"""The whole pipeline over a small made-up corpus: each stage's decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

from orderlens.llm import packing


@pytest.fixture(scope="module")
def corpus(make_docs, spark, tmp_path_factory):
    """Good texts, shouted ones, copies, and odd rows; 4111111111111111 is a well-known test number."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(400)]
    rows = []
    for n in range(400):
        text = " ".join(rng.choices(words, k=rng.randrange(30, 120)))
        rows.append((n, text.upper().replace(" ", "!! ") if n % 4 == 0 else text + ". 4111111111111111", "en", f"s{n % 3}", len(text)))
    rows += [(1000 + n, rows[1][1], "en", "s0", len(rows[1][1])) for n in range(20)]
    rows += [rows[2], (2000, None, None, None, None), (2001, "", "en", None, 0), (None, rows[5][1], None, "s1", 5)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    make_docs(rows, ("row", "label", "time")).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, int(n % 4 != 0), 0) for n in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages(spark, corpus, tmp_path):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, kept = docs.columns, []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, corpus).write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        kept.append(docs.collect())
        assert n == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    good, single, clean, mixed, packed = kept
    ids = lambda rows: {r.doc_id for r in rows if r.doc_id is not None and r.doc_id < 400}
    assert ids(good) == ids(single) == {n for n in range(400) if n % 4}
    assert not {r.doc_id for r in single} & set(range(1000, 1020)) and len(single) == len({r.doc_id for r in single})
    assert len(clean) == len(single) and not any("4111111111111111" in (r.text or "") for r in clean)
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in clean} and sum(r.piece == 0 for r in packed) == len(mixed)


def test_run(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    assert packed.count() > 200
    assert all(len(r.ids) == r.length for r in packed.select("ids", "length").collect())


def test_goes_on_where_it_stopped(spark, corpus, tmp_path, monkeypatch):
    done = []

    def counted(name, stage):
        def run(spark, docs, base_dir):
            done.append(name)
            if name == "mix sources" and done.count(name) == 1:
                raise RuntimeError("stopped")
            return stage(spark, docs, base_dir)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*stage) for stage in corpus_pipeline.STAGES])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, corpus, str(tmp_path))
    assert corpus_pipeline.run(spark, corpus, str(tmp_path)).count() > 200
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert done == [*names[:4], *names[3:]]


def test_empty_tables(spark, make_docs, tmp_path):
    make_docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_sequences_keep_the_training_order(spark, make_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "RANGE_SEQUENCES", 2)
    docs = make_docs([(n, "word " * 200) for n in range(300)])
    docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/docs")
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    by_sequence = [r.doc_id for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset))]
    assert len(by_sequence) == 300 and all(abs(n - doc_id) < 30 for n, doc_id in enumerate(by_sequence))
