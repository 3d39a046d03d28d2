"""A factorisation machine over hashed features of texts.

Every feature has a place in a table of fixed size, given by its hash, with a weight and a short
vector.  A text's score adds the weights of its features and the inner products of all pairs of their
vectors.  So features can count for more, or less, together than alone.  The pairs cost no more
than the features themselves: their sum is half the difference between the square of the vectors' sum
and the sum of their squares.

Most features are rare words that tell nothing, yet each could explain the few texts it is in.  Two
things keep them from it.  Weights are pulled to zero, the more so the less a feature's frequency differs
between the labels.  And vectors, which have no such evidence of their own, are learned after the
weights, from what those leave unexplained.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.batches import WordMemo, map_rows, release_memory

#: Labelled documents to learn from at most, drawn by a hash of their ids.
SAMPLE = 20_000
#: Places of the table, which takes 9 MB.
TABLE = 1 << 18
FACTORS = 8
#: Times that all texts are gone through for the weights alone, then for weights and vectors.
ROUNDS = 20, 5
BATCH = 64
#: Step sizes of weights and vectors.
RATES = 0.2, 0.1
#: Pull on the weight of a feature whose frequencies differ by ``CLEAR`` standard errors, and on all vectors.
PULLS = 1e-4, 0.05
CLEAR = 4.0
#: Strength of the belief that scores need no calibration.
PRIOR = 0.05
#: What is no ASCII letter or digit, nor part of a non-ASCII character, separates terms; A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Machine:
    """A weight and a vector for every place of the table, and a constant."""

    weights: np.ndarray
    vectors: np.ndarray
    constant: float

    def parts(self, places: np.ndarray) -> tuple[float, float]:
        """What the features of a text at these distinct places add by themselves and in pairs."""
        own = self.vectors[places].astype(np.float64)
        return float(self.weights[places].sum(dtype=np.float64)), float((own.sum(0) ** 2).sum() - (own**2).sum()) / 2

    def value(self, places: np.ndarray) -> float:
        """Log odds of label 1."""
        return self.constant + sum(self.parts(places))

    def score(self, places: np.ndarray) -> float:
        """Probability of label 1."""
        return float(logistic(self.value(places)))


def term_hashes(text: str) -> set[bytes]:
    """The distinct terms of a text, A-Z in lower case."""
    return set(text.encode().translate(TERM_BYTES).split())


def place_memo() -> WordMemo:
    return WordMemo(lambda feature: zlib.crc32(feature) % TABLE)


def places_of(features: Iterable[bytes], memo: WordMemo) -> np.ndarray:
    """Distinct places of features in the table."""
    return np.unique(np.fromiter(map(memo.__getitem__, features), np.int32))


def calibrated(machine: Machine, rows: list[np.ndarray], label: np.ndarray) -> Machine:
    """Stretch what features add alone and in pairs, and shift the constant, to fit rows it hasn't learned from.

    Pairs that don't hold there lose their influence.
    """
    known = np.array([(*machine.parts(r), 1.0) for r in rows]).reshape(-1, 3)
    start = np.array([1.0, 1.0, machine.constant])

    def loss(fit: np.ndarray) -> float:  # the prior holds the result near the start
        return float(np.logaddexp(0, (1 - 2 * label) * (known @ fit)).sum() + PRIOR / 2 * ((fit - start) ** 2).sum())

    fit = start
    for _ in range(50):  # Newton's steps, halved until they help
        p = logistic(known @ fit)
        gradient = known.T @ (p - label) + PRIOR * (fit - start)
        step = np.linalg.solve((known * (p * (1 - p))[:, None]).T @ known + PRIOR * np.eye(3), gradient)
        tried = (fit - step / 2**n for n in range(20))
        fit = next((f for f in (np.maximum(t, (0, 0, -np.inf)) for t in tried) if loss(f) < loss(fit)), fit)
    return Machine((fit[0] * machine.weights).astype("f4"), (fit[1] ** 0.5 * machine.vectors).astype("f4"), float(fit[2]))


def fit(rows: list[np.ndarray], label: np.ndarray) -> Machine:
    """Learn from all rows but each fifth, which then sets the scale of the scores."""
    fifth = np.arange(len(rows)) % 5 == 4
    machine = descend([r for r, out in zip(rows, fifth, strict=True) if not out], label[~fifth])
    return calibrated(machine, [r for r, out in zip(rows, fifth, strict=True) if out], label[fifth])


def evidence(every: np.ndarray, label_of: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Standard errors by which each place's frequency differs between rows of label 1 and 0."""
    total, of_ones = np.bincount(every, minlength=TABLE), np.bincount(every, label_of, TABLE)
    share = label.mean()
    spread = np.sqrt(total * share * (1 - share) * (1 - total / (len(label) + 1)) + 0.5)
    return np.abs(of_ones - total * share) / spread


def descend(rows: list[np.ndarray], label: np.ndarray) -> Machine:
    """Learn from the places and the 0/1 label of each row, by gradient steps scaled per value (Adagrad)."""
    rng = np.random.default_rng(7)
    weights, vectors = np.zeros(TABLE), rng.normal(0, 0.03, (TABLE, FACTORS))
    share = (label.sum() + 1) / (len(label) + 2)
    constant, seen_c = float(np.log(share / (1 - share))), 1e-2
    order, batches = rng.permutation(len(rows)), []
    for part in (order[n : n + BATCH] for n in range(0, len(order), BATCH)):
        touched, where = np.unique(np.concatenate([rows[n] for n in part]), return_inverse=True)
        batches.append((np.repeat(np.arange(len(part)), [len(rows[n]) for n in part]), touched, where, label[part]))
    # A place that few batches touch is pulled there for all others as well.
    met = np.bincount(np.concatenate([b[1] for b in batches]), minlength=TABLE) if batches else np.zeros(TABLE)
    vectors[met == 0] = 0
    if not met.any():
        return Machine(weights, vectors, constant)
    missed = len(batches) / np.maximum(1, met)
    clear = evidence(np.concatenate(rows), np.repeat(label, [len(r) for r in rows]), label)
    pull = PULLS[0] * missed * np.minimum(1e3, (CLEAR / np.maximum(clear, 0.1)) ** 8)
    seen_w, seen_v = np.full(TABLE, 1e-2), np.full((TABLE, FACTORS), 1e-1)
    sums_of = lambda at, columns, size: np.stack([np.bincount(at, c, size) for c in columns.T], 1)

    for turn in range(sum(ROUNDS)):
        for own, at, where, y in (batches[n] for n in rng.permutation(len(batches))):
            value = constant + np.bincount(own, weights[at][where], len(y))
            if turn >= ROUNDS[0]:
                v = vectors[at]
                sums = sums_of(own, v[where], len(y))
                value += ((sums**2).sum(1) - np.bincount(own, (v**2).sum(1)[where], len(y))) / 2
            error = (logistic(value) - y) / len(y)
            g = np.bincount(where, error[own], len(at))
            if turn >= ROUNDS[0]:
                gv = sums_of(where, (error[:, None] * sums)[own], len(at)) - g[:, None] * v
                seen_v[at] += gv**2
                step = RATES[1] / np.sqrt(seen_v[at])
                vectors[at] = (v - step * gv) / (1 + step * PULLS[1] * missed[at][:, None])
            seen_w[at] += g**2
            step = RATES[0] / np.sqrt(seen_w[at])
            moved = weights[at] - step * g
            weights[at] = np.sign(moved) * np.maximum(0, np.abs(moved) - step * pull[at])
            seen_c += error.sum() ** 2
            constant -= RATES[0] * error.sum() / np.sqrt(seen_c)
    return Machine(weights, vectors, float(constant))


def learn(docs: DataFrame, labels: DataFrame, features: Callable, sample: int = SAMPLE) -> Machine:
    """Fit a machine on at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; nulls teach nothing).  ``features`` turns the
    columns of ``docs`` after ``doc_id`` into a set of byte strings.  The sample is small enough to send to
    every task and to learn from in a single one; without labels every text scores 0.5.
    """
    drawn = labels.where("doc_id is not null and label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    known = docs.join(F.broadcast(drawn), "doc_id").drop("doc_id")
    known = known.select("label", *(c for c in known.columns if c != "label"))

    def start():
        memo = place_memo()
        return lambda label, *values: [(int(label), places_of(features(*values), memo).tolist())]

    rows = map_rows(known, start, T.StructType([T.StructField("label", T.IntegerType()), T.StructField("features", T.ArrayType(T.IntegerType()))]))

    def fitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        rows, label = [np.array(x.values) for x in table["features"]], table["label"].to_numpy().copy()
        del table
        release_memory()
        machine = fit(rows, label)
        columns = [pa.array([x.tobytes()]) for x in (machine.weights, machine.vectors)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([machine.constant])], ["weights", "vectors", "constant"])

    # Sorted, so that the order in which tasks end doesn't change the machine.
    drawn = rows.repartition(1).sortWithinPartitions("features", "label")
    found = drawn.mapInArrow(fitted, "weights binary, vectors binary, constant double").first()
    if found is None:  # no labelled rows at all
        return fit([], np.empty(0, np.int64))
    weights, vectors = np.frombuffer(found.weights, "f4"), np.frombuffer(found.vectors, "f4")
    return Machine(weights, vectors.reshape(TABLE, FACTORS), found.constant)


def score(docs: DataFrame, machine: Machine, features: Callable) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(machine))
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("score", T.DoubleType())])

    def start():
        memo, machine = place_memo(), Machine(**shared.value)
        return lambda doc_id, *values: [(doc_id, machine.score(places_of(features(*values), memo)))]

    return map_rows(docs, start, schema)


def keep(docs: DataFrame, machine: Machine, features: Callable, columns: list[str], threshold: float) -> DataFrame:
    """The whole rows of ``docs`` whose ``columns`` give a score of ``threshold`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(machine))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, machine = place_memo(), Machine(**shared.value)
        for batch in batches:
            rows = zip(*(batch.column(batch.schema.names.index(c)) for c in columns), strict=True)
            kept = [machine.score(places_of(features(*(v.as_py() for v in row)), memo)) >= threshold for row in rows]
            yield batch.filter(pa.array(kept, pa.bool_()))
        batch = rows = None
        release_memory()

    return docs.mapInArrow(run, docs.schema)
