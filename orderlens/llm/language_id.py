"""Language identification down to spans of mixed-language text.

Every word gets a score for each language: the script it is written in narrows the languages
down, and the letter triples in it, as frequent as in labelled documents, tell them apart.  The
best labelling of all words, with a penalty for each switch of language, gives the spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.batches import map_rows

#: Hash values of letter triples.
TRIPLES = 1 << 15
#: What a switch of language costs, in units of log likelihood.
SWITCH = 12.0
#: A language uses a script if at least this share of its letters is in it.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"
#: First code points of script ranges and the scripts.
SCRIPT_STARTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0780: "Other", 0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Other", 0x0B80: "Tamil", 0x0C00: "Other",
    0x0E00: "Thai", 0x0E80: "Other", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x1380: "Other",
    0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "Other", 0x3040: "Kana", 0x3100: "Other", 0x3400: "Han",
    0xA000: "Other", 0xAC00: "Hangul", 0xD7B0: "Other", 0xF900: "Han", 0xFB00: "Other", 0x20000: "Han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
STARTS = np.array(list(SCRIPT_STARTS), np.uint32)
SCRIPT_OF_START = np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()])


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def triples(text: str, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each letter its place in the text, its script and the hash of it with its neighbours."""
    lowered = text.lower()
    codes = np.frombuffer((lowered if len(lowered) == len(text) else text).encode("utf-32-le"), np.uint32)
    letter = is_letter[codes]
    at = np.flatnonzero(letter)
    padded = np.zeros(len(codes) + 2, np.uint32)
    padded[1:-1] = codes * letter
    mixed = (padded[at] * np.uint32(0x9E3779B1) + padded[at + 1]) * np.uint32(0x85EBCA77) + padded[at + 2]
    mixed *= np.uint32(0xC2B2AE3D)
    return at, SCRIPT_OF_START[np.searchsorted(STARTS, codes[at], "right") - 1], (mixed >> np.uint32(17)).astype(np.int64)


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their scores by letter triple, and the scripts each uses.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either teach nothing.  Every text
    counts in full.  The counts that reach the driver are bounded by languages times triples.
    """
    width = TRIPLES + len(SCRIPTS)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        is_letter = letter_table()
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                own = counts.setdefault(lang.as_py(), np.zeros(width, np.int64))
                _, script, triple = triples(text.as_py(), is_letter)
                own[:TRIPLES] += np.bincount(triple, minlength=TRIPLES)
                own[TRIPLES:] += np.bincount(script, minlength=len(SCRIPTS))
        for lang, own in counts.items():
            cell = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cell), pa.string()), pa.array(cell), pa.array(own[cell])], ["lang", "cell", "n"])

    known = labelled.where("text is not null and lang is not null").select("lang", "text")
    rows = known.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    if not langs:
        return [], np.empty((TRIPLES, 0), np.float32), np.empty((len(SCRIPTS), 0), bool)
    counts = np.zeros((width, len(langs)))
    counts[rows["cell"].to_numpy(), pd.Categorical(rows["lang"], langs).codes] = rows["n"]
    by_triple, by_script = counts[:TRIPLES] + 0.5, counts[TRIPLES:]
    likely = np.log(by_triple / by_triple.sum(0))
    uses = by_script >= SCRIPT_SHARE * by_script.sum(0)
    return langs, (likely - likely.mean(1, keepdims=True)).astype(np.float32), uses


def best_labels(scores: np.ndarray, switch: float) -> np.ndarray:
    """The labelling of words with the highest sum of scores less ``switch`` for each change of label."""
    total = scores.sum(0)
    best = int(total.argmax())
    # If no stretch of words gains over half a switch with another label, one label is best throughout.
    gain = np.cumsum(scores - scores[:, best : best + 1], 0, np.float64)
    lowest = np.minimum(np.minimum.accumulate(gain, 0), 0)
    lowest[1:], lowest[0] = lowest[:-1].copy(), 0
    if (gain - lowest).max() <= switch / 2:
        return np.full(len(scores), best)
    # Plain lists: for a few languages they are many times faster than arrays of that size.
    reached = [[0.0] * scores.shape[1]]
    for word in scores.tolist():
        changed = max(reached[-1]) - switch
        reached.append([(r if r >= changed else changed) + s for r, s in zip(reached[-1], word, strict=True)])
    label = reached[-1].index(max(reached[-1]))
    labels = []
    for before in reversed(reached[:-1]):
        labels.append(label)
        top = max(before)
        if before[label] < top - switch:
            label = before.index(top)
    return np.array(labels[::-1])


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], switch: float = SWITCH) -> DataFrame:
    """Label every text by the language of most of its letters.

    Returns for each row ``doc_id``, ``lang_pred``, ``score`` (the share of letters in that language,
    times how likely it is against the others) and ``spans`` (``start``, ``end`` and ``lang`` of
    stretches of one language).  A text that is null or has no letter, and every text if nothing was
    learned, is ``und`` with score 0 and no spans.
    """
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("lang", T.StringType())])
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("spans", T.ArrayType(span)),
        ]
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        (langs, likely, uses), is_letter = shared.value, letter_table()
        # A script that no language uses doesn't narrow them down.
        barred = np.where(uses | ~uses.any(1, keepdims=True), 0, -2 * switch).astype(np.float32) if langs else None

        def labelled(doc_id, text):
            at, script, triple = triples(text or "", is_letter)
            if not len(at) or not langs:
                return [(doc_id, UNKNOWN, 0.0, [])]
            first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            scores = np.add.reduceat(likely[triple], first, 0) + barred[script[first]]
            labels = best_labels(scores, switch)
            letters = np.diff(first, append=len(at))
            share = np.bincount(labels, letters, len(langs)) / len(at)
            found = int(share.argmax())
            total = scores[labels == found].sum(0, dtype=np.float64)
            sure = 1 / np.exp(np.minimum(total - total[found], 50)).sum()
            new = np.flatnonzero(np.diff(labels, prepend=-1))
            ends = at[np.append(first[new[1:]], len(at)) - 1] + 1
            spans = [(s, e, langs[k]) for s, e, k in zip(at[first[new]].tolist(), ends.tolist(), labels[new].tolist(), strict=True)]
            return [(doc_id, langs[found], float(share[found] * sure), [dict(zip(("start", "end", "lang"), s, strict=True)) for s in spans])]

        return labelled

    return map_rows(docs.select("doc_id", "text"), start, schema)
