"""Language identification: spans of made-up mixed texts, and the labelling against all labellings."""

from __future__ import annotations

import itertools

import numpy as np

from orderlens.llm import language_id

SAMPLE = {
    "en": "the house and the garden that we saw with their children when they were here",
    "de": "das Haus und der Garten den wir mit ihren Kindern sahen als sie hier waren",
    "ru": "дом и сад который мы видели с их детьми когда они были здесь",
}


def test_labelling_is_the_best_of_all():
    rng = np.random.default_rng(6)
    for _ in range(60):
        scores = rng.normal(0, 2, (6, 3)).astype(np.float32)
        value = lambda labels: sum(scores[n, k] for n, k in enumerate(labels)) - 1.5 * sum(a != b for a, b in itertools.pairwise(labels))
        best = max(itertools.product(range(3), repeat=6), key=value)
        assert abs(value(language_id.best_labels(scores, 1.5)) - value(best)) < 1e-4


def test_spans_of_mixed_text(make_docs):
    labelled = make_docs([(n, text, lang, "s", 0) for n, (lang, text) in enumerate(list(SAMPLE.items()) * 3)] + [(90, None, "en", "s", 0), (91, "text", None, "s", 0)])
    model = language_id.learn(labelled)
    assert model[0] == ["de", "en", "ru"]
    mixed = SAMPLE["en"] + ". " + SAMPLE["ru"] + "! " + SAMPLE["de"] + " " + SAMPLE["de"]
    rows = [(1, mixed), (2, SAMPLE["ru"].upper()), (3, None), (4, ""), (5, "12 + 34"), (6, "日本"), (None, SAMPLE["en"]), (7, SAMPLE["en"] * 3000)]
    found = {r.doc_id: r for r in language_id.identify(make_docs(rows, ("score", "spans")), model).collect()}
    assert [(mixed[s.start : s.end], s.lang) for s in found[1].spans] == [(SAMPLE["en"], "en"), (SAMPLE["ru"], "ru"), (f"{SAMPLE['de']} {SAMPLE['de']}", "de")]
    assert found[1].lang_pred == "de" and 0.4 < found[1].score < 0.6
    assert found[2].lang_pred == "ru" and found[2].score > 0.99
    assert all(found[n][1:] == ("und", 0.0, []) for n in (3, 4, 5))
    assert found[6].lang_pred in model[0]
    assert found[None].lang_pred == found[7].lang_pred == "en"


def test_nothing_learned(make_docs):
    empty = make_docs([])
    model = language_id.learn(empty)
    assert language_id.identify(empty, model).count() == 0
    assert language_id.identify(make_docs([(1, "some text")]), model).first().lang_pred == "und"
