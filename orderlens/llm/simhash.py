"""Near-duplicate documents by 64-bit SimHash fingerprints and their bit distance.

A document's fingerprint has a bit set if more than half of its shingles' hashes have it
set, so texts that share most shingles differ in few bits.  Fingerprints within a maximum
bit distance are linked, and documents reachable over links form one group.

The links come from a self-join of binary tries.  Two fingerprints that differ in at most
``d`` bits agree in at least one of ``d + 1`` blocks of bits.  So Spark deals every distinct
fingerprint out once for each block, by the block's value, and the fingerprints that share
that value form a trie that one task joins with itself: it walks pairs of nodes together,
adds up the bits in which they differ, and drops a pair as soon as it exceeds the distance.
A trie reports the tree of its groups rather than all pairs, so a large group of copies
gives as many links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.batches import map_rows
from orderlens.llm.components import connected_components
from orderlens.session import materialize

BITS = 64
HASH_SEED = 42
#: Node pairs that a task expands at once; more wait on a stack.
PAIRS_AT_ONCE = 1 << 20
#: Shingle hashes whose bits a task counts at once.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text: words are runs without ASCII white space, A-Z in lower case.

    A text of fewer words than a shingle is a single shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), HASHES_AT_ONCE):
        spans = zip(starts[at : at + HASHES_AT_ONCE], ends[at : at + HASHES_AT_ONCE], strict=False)
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (a signed long) of every document."""
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("text_hash", T.LongType()),
            T.StructField("fingerprint", T.LongType()),
        ]
    )

    def start():
        return lambda doc_id, text_hash, text: [(doc_id, text_hash, fingerprint(text, shingle_words))]

    return map_rows(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), start, schema)


def joined_trie(codes: np.ndarray, first: np.ndarray, depth: int, max_distance: int) -> np.ndarray:
    """Group the codes of several tries; returns for each code the index of its group's first.

    ``codes`` are distinct and sorted within each trie, ``first`` holds where the tries begin,
    and the codes of a trie share their highest ``depth`` bits.
    """
    group = np.arange(len(codes))
    bounds = np.append(first, len(codes))
    stack = [(depth, bounds[:-1], bounds[1:], bounds[:-1], bounds[1:], np.zeros(len(first), np.int64))]
    while stack:
        depth, a, a_end, b, b_end, errors = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            stack += [
                (depth, *(x[part] for x in (a, a_end, b, b_end, errors))) for part in (slice(half), slice(half, None))
            ]
            continue
        same = a == b
        leaves = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[leaves & ~same], b[leaves & ~same]
        near = np.bitwise_count(codes[i] ^ codes[j]) <= max_distance
        unite(group, i[near], j[near])
        a, a_end, b, b_end, errors, same = (x[~leaves] for x in (a, a_end, b, b_end, errors, same))
        if not len(a):
            continue
        bit = (codes >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
        ones = np.concatenate(([0], np.cumsum(bit, dtype=np.int64)))
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        low_a, high_a, low_b, high_b = (a, a_mid), (a_mid, a_end), (b, b_mid), (b_mid, b_end)
        # A node paired with itself has one pair of unlike children, not two.
        children = [
            (low_a, low_b, errors, None),
            (high_a, high_b, errors, None),
            (low_a, high_b, errors + 1, None),
            (high_a, low_b, errors + 1, ~same),
        ]
        kept: list[list[np.ndarray]] = [[], [], [], [], []]
        for (x, x_end), (y, y_end), e, wanted in children:
            keep = (x < x_end) & (y < y_end) & (e <= max_distance)
            keep &= ~((x == y) & (x_end - x == 1))
            if wanted is not None:
                keep &= wanted
            for column, values in zip(kept, (x, x_end, y, y_end, e), strict=True):
                column.append(values[keep])
        stack.append((depth + 1, *(np.concatenate(column) for column in kept)))
    return group


def unite(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of ``i[n]`` and ``j[n]`` for every n, in place; the lowest index leads."""
    while len(i):
        x, y = group[i], group[j]
        apart = x != y
        i, j, x, y = i[apart], j[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (up := group[group] != group).any():
            group[up] = group[group[up]]


def links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``src``, ``dst`` that connect all fingerprints within ``max_distance`` bits.

    ``distinct`` holds each fingerprint once, in a column ``fingerprint``.
    """
    blocks = max_distance + 1
    starts = [BITS * n // blocks for n in range(blocks + 1)]
    turned = [
        F.struct(
            F.lit(n).alias("block"),
            F.shiftleft("fingerprint", at)
            .bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - at) if at else F.lit(0).cast("long"))
            .alias("code"),
        )
        for n, at in enumerate(starts[:-1])
    ]
    widths = np.diff(starts)
    shortest = int(widths.min())
    dealt = (
        distinct.select(F.explode(F.array(*turned)).alias("t"))
        .select("t.block", "t.code")
        .withColumn("bucket", F.shiftrightunsigned("code", BITS - shortest))
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_block, rest = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            block = np.concatenate((rest_block, batch.column(0).to_numpy(zero_copy_only=False)))
            code = np.concatenate((rest, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
            if not len(code):
                continue
            # The last trie may go on in the next batch.
            last = np.flatnonzero(tries(block, code))[-1]
            yield joined(block[:last], code[:last])
            rest_block, rest = block[last:], code[last:]
        yield joined(rest_block, rest)

    def tries(block: np.ndarray, code: np.ndarray) -> np.ndarray:
        top = code >> np.uint64(BITS - shortest)
        return np.concatenate(([True], (np.diff(block) != 0) | (top[1:] != top[:-1])))[: len(code)]

    def joined(block: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        group = joined_trie(code, np.flatnonzero(tries(block, code)), shortest, max_distance)
        member = np.flatnonzero(group != np.arange(len(code)))
        at = np.array(starts, np.uint64)[block[member]]
        back = (np.uint64(BITS) - at) % np.uint64(BITS)
        ends = [(c << back) | np.where(at > 0, c >> at, np.uint64(0)) for c in (code[member], code[group[member]])]
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in ends], ["src", "dst"])

    return (
        dealt.repartition("block", "bucket")
        .sortWithinPartitions("block", "bucket", "code")
        .select("block", "code")
        .mapInArrow(run, "src long, dst long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns a row for each row of ``docs``: ``doc_id``, ``text_hash``, ``fingerprint`` (16
    hexadecimal digits), ``group`` (a number that a group's members share) and ``component_id``
    (the group's smallest ``doc_id``, null only if none has one).  A null or empty text has
    fingerprint 0 and is linked like any other; repeated rows are returned as often as they come.
    """
    marked = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    linked = connected_components(links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(linked, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    first = grouped.groupBy("group").agg(F.min("first_doc").alias("component_id"))
    groups = grouped.select("fingerprint", "group").join(first, "group")
    return marked.join(groups, "fingerprint").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "group", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest ``doc_id``.

    Returns the columns of ``docs``.  Of repeated rows one stays; a row without ``doc_id`` stays
    only if no member of its group has one.
    """
    marked = near_duplicates(docs, shingle_words, max_distance)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    keys = [F.coalesce(F.col("kept.doc_id").cast("string"), F.lit("")), F.col("kept.text_hash")]
    kept = marked.groupBy("group").agg(F.min(order).alias("kept")).select(F.struct(*keys).alias("key"))
    own = F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64("text"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), own.alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
