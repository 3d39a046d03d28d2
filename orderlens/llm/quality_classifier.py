"""Quality of documents by a factorisation machine over words, structure and metadata.

Structure statistics and the declared length enter as ranges, each range a feature of its own,
so that the machine learns how they act together with words and with each other.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import factorization

#: Classes of bytes: capitals, small letters, digits, white space, line ends, sentence marks, other ASCII signs; the rest is non-ASCII.
CLASSES = {
    b"caps": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"small": b"abcdefghijklmnopqrstuvwxyz",
    b"digits": b"0123456789",
    b"lines": b"\n",
    b"marks": b".,;:'\"()-",
    b"loud": b"!?",
    b"signs": b"#$%&*+/<=>@[\\]^_`{|}~",
}
CLASS_OF_BYTE = np.stack([np.isin(np.arange(256), list(own)) for own in CLASSES.values()], 1).astype(np.float64)


def range_of(share: float) -> bytes:
    """Ranges that grow by half: 0, up to 0.1 %, up to 0.15 %, ..."""
    return b"0" if share <= 0 else b"%d" % max(1, 1 + math.ceil(math.log(share * 1000, 1.5)))


def features(text: str | None, n_chars: int | None) -> set[bytes]:
    """The terms of a text and the ranges of its statistics."""
    text = text or ""
    found, raw = factorization.term_hashes(text), text.encode()
    size, words = max(1, len(raw)), raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    statistics = dict(zip(CLASSES, np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ CLASS_OF_BYTE / size, strict=True))
    statistics |= {
        b"length": len(words) / 1000,
        b"word length": size / (len(words) + 1) / 1000,
        b"repeated words": 1 - len(set(words)) / max(1, len(words)),
        b"repeated lines": 1 - len(set(lines)) / max(1, len(lines)),
        b"declared": (n_chars or 0) / 10_000,
    }
    return found | {b"%s: %s" % (name, range_of(share)) for name, share in statistics.items()}


def columns(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.col("n_chars").cast("long"))


def learn(docs: DataFrame, labels: DataFrame, sample: int = factorization.SAMPLE) -> factorization.Machine:
    """Learn from at most ``sample`` documents of ``docs``; ``labels`` has ``doc_id`` and ``label`` (1: good)."""
    return factorization.learn(columns(docs), labels, features, sample)


def score(docs: DataFrame, machine: factorization.Machine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely good) for every row of ``docs``.

    The whole text and ``n_chars`` count; a null text is read as empty, a null ``n_chars`` as 0.
    Repeated rows and rows without ``doc_id`` are scored like others.
    """
    return factorization.score(columns(docs), machine, features)


def keep_good(docs: DataFrame, machine: factorization.Machine, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns."""
    return factorization.keep(docs, machine, features, ["text", "n_chars"], threshold)
