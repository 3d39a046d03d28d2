"""Runs: stretches of a text that repeat with a fixed period, such as a looping sentence.

Each run starts a Lyndon word (smaller than all its suffixes) as long as its period, under one of
two opposite orders of the words.  So the longest Lyndon word at each position is a candidate, and
a run is what it becomes when extended to both sides for as long as words a period apart agree.
How far they agree is looked up in two suffix trees, of the text and of its reversal: it is the
depth of the lowest common ancestor of two leaves, the least depth between them on an Euler tour.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlens.llm.batches import map_rows

#: Words that a run has at least.
LEAST_WORDS = 12


class SuffixTree:
    """Suffix tree of symbols, the last of which occurs once; built from left to right in linear time (Ukkonen)."""

    def __init__(self, symbols: list[int]):
        size = len(symbols)
        start, end, children = [0], [0], [{}]
        link = [0]
        node = edge = along = pending = 0  # the longest suffix that isn't yet a leaf ends here
        for i, symbol in enumerate(symbols):
            pending += 1
            unlinked = 0
            while pending:
                if not along:
                    edge = i
                child = children[node].get(symbols[edge])
                if child is None:
                    children[node][symbols[edge]] = len(start)
                    start.append(i)
                    end.append(size)
                    children.append(None)
                    link.append(0)
                    above = node
                else:
                    span = end[child] - start[child]
                    if along >= span:
                        node, edge, along = child, edge + span, along - span
                        continue
                    middle = start[child] + along
                    if symbols[middle] == symbol:
                        if unlinked:
                            link[unlinked] = node
                        along += 1
                        break
                    above = len(start)
                    start += [start[child], i]
                    end += [middle, size]
                    children += [{symbols[middle]: child, symbol: above + 1}, None]
                    link += [0, 0]
                    children[node][symbols[edge]] = above
                    start[child] = middle
                if unlinked:
                    link[unlinked] = above
                unlinked = above
                pending -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = i - pending + 1
        self._tour(size, start, end, children)

    def _tour(self, size: int, start: list[int], end: list[int], children: list) -> None:
        """Visit the leaves in order; keep each one's place and the least depth between neighbours."""
        suffixes, between, least = [], [], size
        ahead = [(0, 0, 0)]
        while ahead:
            node, depth, above = ahead.pop()
            least = min(least, above)
            own = children[node]
            if own is None:
                suffixes.append(size - depth)
                between.append(least)
                least = size
            else:
                ahead += [(own[s], depth + end[own[s]] - start[own[s]], depth) for s in sorted(own, reverse=True)]
        self.place = np.empty(size, np.int64)
        self.place[suffixes] = np.arange(size)
        # Least depths over 1, 2, 4 ... neighbours, so that two lookups cover any stretch.
        self.least = [np.array(between)]
        while 2 << len(self.least) <= 2 * size:
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from positions ``a`` and ``b`` on; the two differ in each pair."""
        a, b = self.place[a], self.place[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        step = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(step):
            own = step == k
            found[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << k)])
        return found


def lyndon_candidates(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest Lyndon word at each position, for both orders: it ends before the next smaller suffix."""
    found = []
    for order in (place.tolist(), (-place).tolist()):
        waiting: list[int] = []
        for i, own in enumerate(order):
            while waiting and order[waiting[-1]] > own:
                found.append((waiting.pop(), i))
            waiting.append(i)
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def runs_of(symbols: list[int], least: int) -> np.ndarray:
    """All runs as rows of start, length and period, sorted; the last symbol occurs nowhere else."""
    ahead, back = SuffixTree(symbols), SuffixTree([*symbols[-2::-1], symbols[-1]])
    start, end = lyndon_candidates(ahead.place)
    period, last = end - start, len(symbols) - 2
    left, inner = np.zeros(len(start), np.int64), start > 0
    left[inner] = back.common(last + 1 - start[inner], last + 1 - end[inner])
    length = left + period + ahead.common(start, end)
    runs = np.column_stack((start - left, length, period))[length >= np.maximum(least, 2 * period)]
    return np.unique(runs, axis=0)


def repetitive(words: list[bytes], least: int) -> np.ndarray:
    """Numbers of the words that may lie in runs, as a text's other words needn't be searched.

    At least half of a run's words, and of ``least``, agree with those a period later.  So windows of
    half of ``least`` words, each found twice within a stretch, cover every run; other words end a
    stretch, and shorter stretches may lose further windows.
    """
    width = max(1, least // 2)
    own = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    at = np.arange(len(words))
    while len(at) >= least:
        stretch = np.cumsum(np.diff(at, prepend=at[0]) > 1)
        count = len(at) - width + 1
        key = stretch[:count].astype(np.uint64)
        for n in range(width):
            key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + own[at[n : n + count]]
        whole = np.flatnonzero(stretch[:count] == stretch[width - 1 :])
        _, which, times = np.unique(key[whole], return_inverse=True, return_counts=True)
        again = whole[times[which] > 1]
        change = np.bincount(again, minlength=len(at) + 1) - np.bincount(again + width, minlength=len(at) + 1)
        kept = at[np.cumsum(change)[:-1] > 0]
        if len(kept) == len(at):
            return at
        at = kept
    return at[:0]


def find_in(words: list[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of ``words``, in that order."""
    at = repetitive(words, least).tolist()
    if not at:
        return []
    number: dict[bytes, int] = {}
    symbols, origin, fresh = [], [], -1
    for i, following in pairwise([*at, -1]):
        symbols.append(number.setdefault(words[i], len(number)))
        origin.append(i)
        if following != i + 1:  # a symbol of its own ends each stretch
            symbols.append(fresh)
            origin.append(-1)
            fresh -= 1
    return sorted((origin[start], length, period) for start, length, period in runs_of(symbols, least).tolist())


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Find the runs of each whole text and reduce them to their first period.

    Returns for every row ``doc_id``; ``runs``, an array of ``start`` (number of a word, from 0),
    ``length`` and ``period`` (the smallest) of all stretches of ``least`` words and two periods or
    more that can't be extended; and ``collapsed``, the text's words without those that follow the first
    period of a run, joined by spaces.  Null and empty texts have no runs and collapse to an
    empty text; repeated rows are searched like others.
    """
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("runs", T.ArrayType(run)),
            T.StructField("collapsed", T.StringType()),
        ]
    )

    def searched(doc_id, text):
        words = (text or "").encode().split()
        runs = find_in(words, least)
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        return [(doc_id, runs, b" ".join(words[i] for i in np.flatnonzero(kept)).decode())]

    return map_rows(docs.select("doc_id", "text"), lambda: searched, schema)
