"""How differently sources of one language use its terms.

Every source gets a smoothed share of each term that several documents of the language use.  Two
sources are as far apart as a chi-squared distance of their shares, summed over all terms; the terms
that set a source apart are those it uses more than its language does.

A source's counts are the leaves of a segment tree over the terms.  Equal subtrees are stored
once, so the many rare terms that most sources lack take a few nodes.  Two trees are compared from
their roots downwards together, and a pair of nodes that comes up again is not followed again but
counted, so each pair of counts is priced once.  Terms are dealt into blocks that Spark compares
independently and adds up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize

#: Documents of a language that have a term for it to count.
LEAST_DOCUMENTS = 3
#: Terms reported for each source.
TOP_TERMS = 200
#: Shares are whole numbers of this unit.
UNIT = 1_000_000_000
#: Counts (terms times sources) that a task compares together.
BLOCK_COUNTS = 1 << 18
#: Different terms that a task counts before it hands on their counts and starts afresh.
COUNTED_TERMS = 500_000
#: ASCII letters, in lower case, and all non-ASCII characters make up terms; the rest separates them.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))

COUNTED = "lang string, source string, term string, n long, docs long"
FOUND = "lang string, source string, part string, item string, value long"


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term of a task's groups; a row without term stands for the group itself."""
    schema = pa.schema({"lang": pa.string(), "source": pa.string(), "term": pa.string(), "n": pa.int64(), "docs": pa.int64()})
    groups: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    size = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in groups.items():
            # Both counters met their terms in the same order.
            columns = [*([value] * (len(times) + 1) for value in (lang, source)), [None, *times], [0, *times.values()], [0, *docs.values()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
        groups.clear()

    for batch in batches:
        for *group, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            terms = text.as_py().encode().translate(TERM_BYTES).split()
            times, docs = groups[tuple(group)]
            size -= len(times)
            times.update(terms)
            docs.update(list(dict.fromkeys(terms)))
            size += len(times)
            if size > COUNTED_TERMS:
                yield from counted()
                size = 0
    yield from counted()


def shares(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + UNIT * (count + 1) // total``, by long division in thousands so that no product overflows."""
    found, rest = np.zeros_like(count), count + 1
    for _ in range(3):
        found, rest = found * 1000 + rest * 1000 // total, rest * 1000 % total
    return found + 1


def price(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (own - other) ** 2 // other


class SharedTrees:
    """Segment trees over the rows of ``counts``, a power of two long, in which equal subtrees are one node."""

    def __init__(self, counts: np.ndarray):
        self.counts, nodes = np.unique(counts, return_inverse=True)
        nodes = nodes.reshape(counts.shape)
        self.children = []  # from the roots down
        while nodes.shape[1] > 1:
            pairs, at = np.unique(nodes[:, ::2] << 32 | nodes[:, 1::2], return_inverse=True)
            nodes = at.reshape(len(nodes), -1)
            self.children.insert(0, np.stack((pairs >> 32, pairs & 0xFFFFFFFF)))
        self.roots = nodes[:, 0]

    def pairs_of_counts(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different pairs of counts that rows ``a`` and ``b`` have at a place, and how often."""
        one, other, times = self.roots[[a]], self.roots[[b]], np.ones(1, np.int64)
        for below in self.children:
            met, at = np.unique(np.concatenate(below[:, one]) << 32 | np.concatenate(below[:, other]), return_inverse=True)
            sums = np.zeros(len(met), np.int64)
            np.add.at(sums, at, np.concatenate((times, times)))
            one, other, times = met >> 32, met & 0xFFFFFFFF, sums
        return self.counts[one], self.counts[other], times


def compare_block(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Distances of all sources of a language over a block of its terms, and each source's leading terms there."""
    lang, sources = groups["lang"][0].as_py(), groups["source"].to_pylist()
    total = groups["words"].to_numpy() + groups["terms"].to_numpy()
    whole = int(groups["words"].to_numpy().sum() + groups["terms"][0].as_py())
    names, term = np.unique(np.array([t.encode() for t in terms["term"].to_pylist()], object), return_inverse=True)
    place = {source: n for n, source in enumerate(sources)}
    source = np.array([place[s] for s in terms["source"].to_pylist()], np.int64)
    counts = np.zeros((len(sources), len(names)), np.int64)
    counts[source, term] = terms["n"].to_numpy()
    found: list[tuple] = []

    # Terms in order of their frequency have more subtrees in common; -1 fills up the last ones.
    order = np.argsort(-counts.sum(0), kind="stable")
    width = 1 << max(0, len(names) - 1).bit_length()
    trees = SharedTrees(np.pad(counts[:, order], ((0, 0), (0, width - len(names))), constant_values=-1))
    for a in range(len(sources)):
        for b in range(a):
            one, other, times = trees.pairs_of_counts(a, b)
            real = one >= 0
            p, q, times = shares(one[real], total[a]), shares(other[real], total[b]), times[real]
            found.append((sources[a], "pair", sources[b], int((price(p, q) * times).sum())))
            found.append((sources[b], "pair", sources[a], int((price(q, p) * times).sum())))

    usual = shares(counts.sum(0), whole) if len(names) else counts.sum(0)
    for a, name in enumerate(sources):
        own = shares(counts[a], total[a]) if len(names) else counts[a]
        above = np.flatnonzero((counts[a] > 0) & (own > usual))
        value = price(own[above], usual[above])
        for n in np.argsort(-value, kind="stable")[:TOP_TERMS].tolist():  # the names are sorted, so ties are too
            found.append((name, "term", names[above[n]].decode(), int(value[n])))
    columns = zip(*found, strict=True) if found else [[]] * 4
    own, part, item, value = (list(c) for c in columns)
    kinds = pa.schema({"lang": pa.string(), "source": pa.string(), "part": pa.string(), "item": pa.string(), "value": pa.int64()})
    return pa.table([[lang] * len(own), own, part, item, value], schema=kinds)


def compare_sources(docs: DataFrame) -> DataFrame:
    """Compare all sources of each language, over all documents.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, highest value first, ties by item).
    Part ``pair`` has the distance to each other source of the language, part ``term`` the
    :data:`TOP_TERMS` terms that the source uses more than its language does.

    A language or source that is null counts as one named by an empty string, a null text as an empty one.
    Sources without any term are compared like others.  Repeated rows count as documents of their own.
    """
    filled = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    sums = filled.mapInArrow(count_terms, COUNTED).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    known = sums.withColumn("docs", F.sum("docs").over(Window.partitionBy("lang", "term")))
    known = materialize(known.where(F.col("term").isNull() | (F.col("docs") >= LEAST_DOCUMENTS)).drop("docs"))

    # Columns get new identities here, as Spark can't tell those of two descendants of a table apart.
    groups = known.groupBy(F.col("lang").alias("lang"), F.col("source").alias("source")).agg(F.sum("n").alias("words"))
    langs = known.groupBy(F.col("lang").alias("lang")).agg(F.countDistinct("term").alias("terms"), F.countDistinct("source").alias("sources"))
    langs = materialize(langs.withColumn("blocks", F.floor(F.col("terms") * F.col("sources") / BLOCK_COUNTS) + 1))
    blocks = groups.join(langs, "lang").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = known.where("term is not null").join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    pieces = (
        dealt.select("lang", "block", "source", "term", "n")
        .groupBy("lang", "block")
        .cogroup(blocks.select("lang", "block", "source", "words", "terms").groupBy("lang", "block"))
        .applyInArrow(compare_block, FOUND)
    )
    totals = pieces.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return totals.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


#: The same distances and terms, straight from the counts.
SOURCE_DIVERGENCE_SQL = f"""
WITH d AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
),
w AS (SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term FROM w GROUP BY ALL HAVING count(DISTINCT id) >= {LEAST_DOCUMENTS}),
n AS (SELECT lang, source, term, count(*) AS n FROM w JOIN kept USING (lang, term) GROUP BY ALL),
grid AS (
  SELECT g.lang, g.source, k.term, coalesce(n.n, 0)::HUGEINT AS n
  FROM (SELECT DISTINCT lang, source FROM d) g JOIN kept k ON k.lang = g.lang
  LEFT JOIN n ON n.lang = g.lang AND n.source = g.source AND n.term = k.term
),
whole AS (SELECT lang, term, sum(n)::HUGEINT AS n FROM grid GROUP BY ALL),
p AS (SELECT lang, source, term, n, 1 + {UNIT} * (n + 1) // (sum(n) OVER g + count(*) OVER g)::HUGEINT AS p
      FROM grid WINDOW g AS (PARTITION BY lang, source)),
q AS (SELECT lang, term, 1 + {UNIT} * (n + 1) // (sum(n) OVER g + count(*) OVER g)::HUGEINT AS q
      FROM whole WINDOW g AS (PARTITION BY lang)),
groups AS (SELECT DISTINCT lang, source FROM d),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(v.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (
    SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // y.p) AS value
    FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL
  ) v ON v.lang = a.lang AND v.source = a.source AND v.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= {TOP_TERMS}
"""
