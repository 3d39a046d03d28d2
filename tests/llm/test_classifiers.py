"""The factorisation machine: its score against a sum over all pairs, and held-out accuracy."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from orderlens.llm import factorization, quality_classifier, toxicity

FILLER = [f"word{n}" for n in range(300)]


def test_score_is_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    machine = factorization.Machine(rng.normal(size=20), rng.normal(size=(20, 8)), 0.3)
    known = [3, 7, 12]
    pairs = sum(machine.vectors[i] @ machine.vectors[j] for i in known for j in known if i < j)
    value = machine.value(np.array(known))
    assert value == pytest.approx(0.3 + machine.weights[known].sum() + pairs)


@pytest.mark.parametrize("others", [5, 20])
def test_learns_what_only_pairs_tell(others):
    """Made-up rows whose label depends on two even chances being equal, so that neither tells anything alone."""
    rng = random.Random(3)
    rows, label = [], []
    for n in range(4000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        features = [b"a"] * a + [b"b"] * b + [b"%d" % rng.randrange(300) for _ in range(others)]
        rows.append(factorization.places_of(features, factorization.place_memo()))
        label.append(int(a == b))
    machine = factorization.fit(rows[:3000], np.array(label[:3000]))
    right = lambda machine: np.mean([(machine.score(r) >= 0.5) == y for r, y in zip(rows[3000:], label[3000:], strict=True)])
    assert right(machine) > 0.95
    assert right(factorization.Machine(machine.weights, 0 * machine.vectors, machine.constant)) < 0.6


def test_pairs_do_no_harm_where_words_tell_all(spark, data_root):
    """Held-out documents are judged as well as without pairs, or better."""
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    known = read("documents").join(read("labels"), "doc_id").where("toxic is not null and quality is not null").orderBy("doc_id").collect()
    memo = factorization.place_memo()
    for label, features in ((lambda r: r.toxic, lambda r: toxicity.features(r.text)), (lambda r: r.quality, lambda r: quality_classifier.features(r.text, r.n_chars))):
        rows, labels = [factorization.places_of(features(r), memo) for r in known], np.array([label(r) for r in known])
        held = np.arange(len(known)) % 4 == 2
        machine = factorization.fit([r for r, out in zip(rows, held) if not out], labels[~held])
        alone = factorization.Machine(machine.weights, 0 * machine.vectors, machine.constant)
        right, without = (np.mean([(m.score(rows[n]) >= 0.5) == labels[n] for n in np.flatnonzero(held)]) for m in (machine, alone))
        assert right > 0.96 and right > without - 0.002


@pytest.mark.parametrize("operator", [toxicity, quality_classifier])
def test_held_out_accuracy(make_docs, spark, operator):
    """Made-up texts: 'grub' with 'nib' marks label 1, as do many signs for nobody."""
    rng = random.Random(9)
    rows, labels = [], []
    for n in range(900):
        label = n % 3 == 0
        words = rng.choices(FILLER, k=rng.randrange(5, 60)) + (["GRUB!", "nib"] if label else [])
        rng.shuffle(words)
        rows.append((n, " ".join(words)))
        labels.append((n, int(label)))
    rows += [(None, "no id"), (None, "no id"), (2000, None), (2001, ""), (2002, "x" * 300_000), (2003, "1 é 日本 " * 20_000)]
    docs = make_docs(rows, ("label", "score", "features"))
    known = spark.createDataFrame([(i, y) for i, y in labels if i % 5] + [(2000, None), (None, 1)], "doc_id long, label int")
    machine = operator.learn(docs, known)
    found = operator.score(docs, machine).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    score = {r.doc_id: r.score for r in found}
    assert np.mean([(score[i] >= 0.5) == y for i, y in labels if i % 5 == 0]) > 0.97
    again = operator.learn(docs.repartition(3), known.repartition(5))
    assert math.isclose(again.constant, machine.constant) and (again.weights == machine.weights).all()


@pytest.mark.parametrize("operator", [toxicity, quality_classifier])
def test_empty_tables(make_docs, spark, operator):
    none = spark.createDataFrame([], "doc_id long, label int")
    machine = operator.learn(make_docs([]), none)
    assert operator.score(make_docs([]), machine).count() == 0
    assert operator.score(make_docs([(1, None)]), machine).first().score == pytest.approx(0.5)
