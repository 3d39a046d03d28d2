"""Toxicity of texts by a factorisation machine over their hashed terms.

Single terms and pairs count: an insult together with the mention of a group may weigh more than
either alone, which a model that only adds up weights can't learn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.llm import factorization


def features(text: str | None) -> set[bytes]:
    return factorization.term_hashes(text or "")


def learn(docs: DataFrame, labels: DataFrame, sample: int = factorization.SAMPLE) -> factorization.Machine:
    """Learn from at most ``sample`` documents of ``docs``; ``labels`` has ``doc_id`` and ``label`` (1: toxic)."""
    return factorization.learn(docs.select("doc_id", "text"), labels, features, sample)


def score(docs: DataFrame, machine: factorization.Machine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) for every row of ``docs``.

    The whole text counts.  A null or empty text gets the score of a text without known terms;
    repeated rows and rows without ``doc_id`` are scored like others.
    """
    return factorization.score(docs.select("doc_id", "text"), machine, features)
