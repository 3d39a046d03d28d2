"""Exact top-k search by inner product over whole-number vectors.

Candidates are split into parts, each an index of its own.  A part's postings, the components of its
vectors that aren't 0, are kept in segments by impact: how many bits their size takes.  Scores build up one
segment after another, the largest impact first, for a batch of queries at once.  What is still to come is
bounded by the length of a vector's remaining components.  Vectors that can't reach a query's best any
more, in this part or those before it, get no further reading, and reading stops once few are left.  Those are
scored exactly, and nothing else needs to be.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and candidates of one task.  Either side is read once for each block of the other.
QUERY_BLOCK, CANDIDATE_BLOCK = 32_768, 8192
#: Queries and candidates that are compared at a time within a task; such a table of scores fits a processor's cache.
QUERIES_AT_ONCE, INDEX_PART = 256, 1024
#: Possible members per wanted one at which exact scoring takes over.
FEW = 8


class Segment(NamedTuple):
    """Postings of one impact."""

    vectors: np.ndarray  # those that have such components
    values: np.ndarray  # one row for each of them, 0 where a component has another impact
    postings: np.ndarray  # how many each has
    rest: np.ndarray  # the length that the components of lower impact leave, for every vector of the part


def whole_numbers(vector: Column, scale: float = 256.0) -> Column:
    """Each component times ``scale``, rounded down; null if any is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def segments(vectors: np.ndarray) -> list[Segment]:
    """The postings of some vectors by impact, the highest first."""
    impact = np.frexp(np.abs(vectors).astype(np.float64))[1]
    rest = (vectors.astype(np.float64) ** 2).sum(1)
    found = []
    for level in range(int(impact.max(initial=0)), 0, -1):
        here = impact == level
        held = np.flatnonzero(here.any(1))
        values = np.where(here[held], vectors[held], 0).astype(np.float64)
        rest = rest.copy()
        rest[held] -= (values**2).sum(1)
        found.append(Segment(held, values, here[held].sum(1), np.sqrt(np.maximum(rest, 0))))
    return found


def possible_members(queries: np.ndarray, index: list[Segment], size: int, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Pairs of vector and query among which are all of the ``k`` highest scores that reach the query's ``floor``.

    ``index`` holds ``size`` vectors.  Also returns how many postings were read.
    """
    k = min(k, size)
    partial = np.zeros((size, len(queries)))
    length = np.sqrt((queries**2).sum(1))
    possible, wanted, read = np.ones(partial.shape, bool), np.ones(size, bool), 0
    for segment in index:
        use = wanted[segment.vectors]
        partial[segment.vectors[use]] += segment.values[use] @ queries.T
        read += int(segment.postings[use].sum())
        # The remaining components add no more than the product of the lengths; the other terms cover rounding.
        bound = segment.rest[:, None] * length * (1 + 1e-9) + np.abs(partial) * 1e-12 + 1e-6
        floor = np.maximum(floor, np.partition(np.where(possible, partial - bound, -np.inf), size - k, 0)[size - k])
        possible &= partial + bound >= floor
        wanted = possible.any(1)
        if possible.sum() <= FEW * k * len(queries):
            break
    return *np.nonzero(possible), read


def best_of(queries: np.ndarray, query_id: np.ndarray, vectors: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Query, vector and score of the ``k`` highest scores of each query, ties to the smaller id."""
    parts = [slice(n, n + INDEX_PART) for n in range(0, len(vectors), INDEX_PART)]
    indexes = [segments(vectors[part]) for part in parts]
    # A query may meet itself, as often as its id is repeated.
    own = int(np.unique(vec_id, return_counts=True)[1].max())
    found = []
    for n in range(0, len(queries), QUERIES_AT_ONCE):
        asked, asked_id = queries[n : n + QUERIES_AT_ONCE], query_id[n : n + QUERIES_AT_ONCE]
        floor = np.full(len(asked), -np.inf)
        best = np.empty((3, 0), np.int64)  # number of the query, vector, score
        for part, index in zip(parts, indexes, strict=True):
            held, held_id = vectors[part], vec_id[part]
            j, i, _ = possible_members(asked.astype(np.float64), index, len(held), k + own, floor)
            other = asked_id[i] != held_id[j]
            i, j = i[other], j[other]
            best = np.concatenate((best, np.stack((i, held_id[j], np.einsum("nd,nd->n", asked[i], held[j])))), 1)
            best = best[:, np.lexsort((best[1], -best[2], best[0]))]
            place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
            floor[best[0][place == k - 1]] = best[2][place == k - 1]
            best = best[:, place < k]
        found.append(np.stack((asked_id[best[0]], best[1], best[2])))
    return np.concatenate(found, 1)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, ties to the smaller id.

    Both tables have ``vec_id`` and ``vector`` (whole numbers; shorter vectors are read as ending in
    zeros).  Rows with a null in either take no part.  Candidates with the query's own id are left
    out; queries that agree in their id are one query.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``.
    """
    usable = "vec_id is not null and vector is not null"
    queries = queries.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    candidates = candidates.where(usable).select("vec_id", "vector")
    query_blocks = queries.count() // QUERY_BLOCK + 1
    blocks = candidates.count() // CANDIDATE_BLOCK + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("q", F.pmod(F.hash("vec_id"), F.lit(query_blocks))).withColumn("c", every(blocks))
    held = candidates.withColumn("c", F.pmod(F.hash("vec_id", "vector"), F.lit(blocks))).withColumn("q", every(query_blocks))

    def matrix(rows: pa.Table, width: int) -> np.ndarray:
        sizes = np.array([len(v) for v in rows["vector"]])
        out = np.zeros((len(sizes), width), np.int64)
        out[np.arange(width) < sizes[:, None]] = rows["vector"].combine_chunks().flatten().to_numpy()
        return out

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        found = np.empty((3, 0), np.int64)
        if len(left) and len(right):
            width = max(len(v) for rows in (left, right) for v in rows["vector"])
            found = best_of(matrix(left, width), left["vec_id"].to_numpy(), matrix(right, width), right["vec_id"].to_numpy(), k)
        return pa.table(list(found), ["query_id", "vec_id", "score"])

    pairs = asked.groupBy("q", "c").cogroup(held.groupBy("q", "c")).applyInArrow(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
