"""Quality rules: counts that reveal broken texts, and divergence from what a language looks like.

A text passes if it has enough words, doesn't repeat itself, and its use of character classes and
of common words is close to that of some language of the corpus.  Closeness is Jensen-Shannon
distance.  A short text strays further by chance, so the limits widen with one over the root of
its length, and below a minimum length only the counts decide.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.batches import as_batch, map_rows
from orderlens.session import materialize

LEAST_WORDS = 10
#: Percentage of words in repeated windows beyond which a text fails.
MOST_REPEATED = 20
WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\x0b\x0c\r"
#: Common words of a language's reference.
COMMON_WORDS = 50
#: Different words, over all languages, that a task counts before it hands on their counts and starts afresh.
COUNTED_WORDS = 500_000
#: Texts below this number of words are not compared with references.
COMPARED_WORDS = 40
#: Limits of the two distances: a constant and what is added over the root of the number of words.
CLASS_LIMIT = (0.13, 1.5)
WORD_LIMIT = (0.12, 3.2)
#: Character classes by byte: capitals, small letters, digits, white space, sentence marks, other ASCII signs, non-ASCII.
CLASS_RANGES = (range(65, 91), range(97, 123), range(48, 58), WHITE, b".,;:!?'\"()-", range(128), range(256))
BYTE_CLASS = np.array([next(n for n, own in enumerate(CLASS_RANGES) if b in own) for b in range(256)])
CLASSES = len(CLASS_RANGES)


@dataclass
class References:
    """For each language its shares of character classes, its common words and their shares."""

    langs: list[str]
    classes: np.ndarray
    words: list[dict[bytes, int]]
    shares: np.ndarray


def class_counts(raw: bytes) -> np.ndarray:
    return np.bincount(BYTE_CLASS, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), CLASSES)


def learn_references(docs: DataFrame) -> References:
    """Character classes and common words of each language over all texts with a ``lang`` that pass the counts.

    Tasks hand on the counts of all words, in parts of bounded size, and Spark adds them up.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(CLASSES))
        total: Counter = Counter()
        size = 0
        schema = pa.schema({"lang": pa.string(), "word": pa.binary(), "n": pa.float64(), "class": pa.int32()})
        word_rows = lambda lang: [(lang, word, float(n), None) for word, n in words.pop(lang).items()]
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                raw = text.as_py().encode()
                if broken(raw.split()):
                    continue
                classes[lang] += class_counts(raw)
                own = raw.lower().split()
                size -= len(words[lang])
                words[lang].update(own)
                size += len(words[lang])
                total[lang] += len(own)
                if size > COUNTED_WORDS:
                    for counted in list(words):
                        yield as_batch(word_rows(counted), schema)
                    size = 0
        rows = [(lang, None, n, kind) for lang, own in classes.items() for kind, n in enumerate(own.tolist())]
        rows += [(lang, None, float(n), None) for lang, n in total.items()]
        yield as_batch(rows, schema)
        for lang in list(words):
            yield as_batch(word_rows(lang), schema)

    known = docs.where("text is not null and lang is not null").select("lang", "text")
    counted = known.mapInArrow(count, "lang string, word binary, n double, class int")
    counts = materialize(counted.groupBy("lang", "word", "class").agg(F.sum("n").alias("n")))
    # Spark keeps no more than the wanted rows of each language before it ranks them.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    common = counts.where("word is not null").withColumn("place", place).where(F.col("place") <= COMMON_WORDS)
    rows = common.unionByName(counts.where("word is null").withColumn("place", F.lit(None).cast("int"))).collect()
    langs = sorted({r.lang for r in rows})
    classes, shares = np.zeros((len(langs), CLASSES)), np.zeros((len(langs), COMMON_WORDS + 1))
    words: list[dict[bytes, int]] = [{} for _ in langs]
    for r in rows:
        k = langs.index(r.lang)
        if r["class"] is not None:
            classes[k, r["class"]] = r.n
        elif r.word is not None:
            words[k][bytes(r.word)] = r.place - 1
            shares[k, r.place - 1] = r.n
        else:
            shares[k, -1] = r.n
    shares[:, -1] = np.maximum(0, shares[:, -1] - shares[:, :-1].sum(1))  # all other words
    normal = lambda x: x / np.maximum(1, x.sum(1, keepdims=True))
    return References(langs, normal(classes), words, normal(shares))


def distance(own: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of counts to the row of shares beside it."""
    own = own / np.maximum(1, own.sum(-1, keepdims=True))
    middle = (own + references) / 2
    safe = np.where(middle > 0, middle, 1)
    parts = [np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / safe), 0).sum(-1) for x in (own, references)]
    return np.sqrt(np.maximum(0, (parts[0] + parts[1]) / 2))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of :data:`WINDOW_WORDS` found twice or more, the first one included."""
    if len(words) <= WINDOW_WORDS:
        return 0
    own = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = len(words) - WINDOW_WORDS + 1
    windows = np.zeros(count, np.uint64)
    for n in range(WINDOW_WORDS):
        windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + own[n : n + count]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[again] += 1
    change[again + WINDOW_WORDS] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def broken(words: list[bytes], repeated: int | None = None) -> bool:
    """Whether a text has too few words, or too many in repeated windows."""
    repeated = repeated_words(words) if repeated is None else repeated
    return len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED * len(words)


def judge(docs: DataFrame, references: References) -> DataFrame:
    """Counts and verdict for every row of ``docs``, over its whole text.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too few words or too many in repeated windows), ``kept``,
    and the distances ``class_distance`` and ``word_distance`` to the closest language (null for a
    text too short to compare, or without references).  A null text is an empty one and fails.
    """
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema["doc_id"].dataType)]
        + [T.StructField(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        + [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")]
        + [T.StructField(name, T.DoubleType()) for name in ("class_distance", "word_distance")]
    )
    shared = docs.sparkSession.sparkContext.broadcast(vars(references))

    def start():
        known = References(**shared.value)
        common = sorted(set().union(*known.words))
        index = {word: n for n, word in enumerate(common)}
        # Counts of the languages' common words, from counts of all of them.
        places = np.full((len(known.langs), COMMON_WORDS), len(common))
        for k, own in enumerate(known.words):
            places[k, list(own.values())] = [index[word] for word in own]

        def judged(doc_id, text):
            text = text or ""
            raw = text.encode()
            words = raw.split()
            n, repeated = len(words), repeated_words(words)
            lines = [line for line in raw.split(b"\n") if line.strip()]
            failed = broken(words, repeated)
            by_class = by_word = None
            if n >= COMPARED_WORDS and known.langs:
                by_class = float(distance(class_counts(raw), known.classes).min())
                found = np.bincount(np.fromiter((index.get(w, len(common) + 1) for w in raw.lower().split()), np.int64, n), minlength=len(common) + 2)
                found[len(common)] = 0
                own = found[places]
                by_word = float(distance(np.column_stack((own, n - own.sum(1))), known.shares).min())
            strange = by_class is not None and any(d > limit[0] + limit[1] / n**0.5 for d, limit in ((by_class, CLASS_LIMIT), (by_word, WORD_LIMIT)))
            counts = n, len(text) - len(raw) + len(raw.translate(None, WHITE)), len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated
            return [(doc_id, *counts, failed, not (failed or strange), by_class, by_word)]

        return judged

    return map_rows(docs.select("doc_id", "text"), start, schema)
