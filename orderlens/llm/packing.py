"""Packing tokenised documents into training sequences of a fixed capacity.

Only documents longer than a sequence are cut.  Pieces are placed by the sum-of-squares rule:
keep a count of open sequences for each residual gap, and put a piece where the sum of the
squared counts becomes smallest.  That keeps a stock of varied gaps, so that most sequences
end up exactly full.  Pieces are dealt into groups of bounded size that Spark packs independently;
a group is large enough for its last open sequences not to matter.  They are dealt at random, or,
where documents have an order to be trained in, by ranges of it.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from orderlens.llm.batches import map_rows
from orderlens.session import materialize

#: Pieces that one task packs together.
GROUP_PIECES = 1 << 14
#: Sequences that a range of ordered documents fills; within a range the order is kept only roughly.
RANGE_SEQUENCES = 128
#: How byte-level tokenizers split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Encodes texts to bytes of little-endian 32-bit token ids.

    A plain byte-level vocabulary whose merges are numbered in order gives the same ids as ranks
    of byte strings, which encode several times faster.  Other tokenizers, and texts that spell
    out a special token, are encoded by the tokenizer itself.
    """

    def __init__(self, definition: str):
        self.tokenizer, parts = Tokenizer.from_str(definition), json.loads(definition)
        self.special = [token["content"] for token in parts.get("added_tokens", ())]
        self.ranks = self.as_ranks(parts)

    def as_ranks(self, parts: dict) -> tiktoken.Encoding | None:
        split, model = parts.get("pre_tokenizer") or {}, parts["model"]
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        if not plain or model["type"] != "BPE" or any(parts.get(k) for k in ("normalizer", "truncation", "padding")):
            return None
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        order = [model["vocab"][left + right] for left, right in merges]
        if order != sorted(order):
            return None
        # Printable Latin-1 characters stand for their own bytes, the others for characters from 256 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in printable}
        byte |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in set(printable))}
        ranks = {bytes(map(byte.__getitem__, k)): n for k, n in model["vocab"].items() if k not in self.special}
        return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> bytes:
        if self.ranks and not any(s in text for s in self.special):
            return np.array(self.ranks.encode_ordinary(text), "<u4").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Tokenise every document, close it with ``end_id`` and cut it into pieces of ``capacity``.

    All pieces but the first are full.  ``tokenizer_file`` is read once, on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    end = np.array([end_id], "<u4").tobytes()

    def start():
        encode = Encoder(definition.value)

        def pieces(doc_id, text):
            ids = memoryview(encode(text or "") + end)
            total = len(ids) // 4
            at, stop = 0, (total - 1) % capacity + 1
            for piece in range((total - 1) // capacity + 1):
                own = ids[4 * at : 4 * stop]
                row = (doc_id, piece, at, stop - at, zlib.crc32(own))
                yield (*row, np.frombuffer(own, "<i4")) if with_ids else row
                at, stop = stop, stop + capacity

        return pieces

    return map_rows(docs.select("doc_id", "text"), start, T.StructType(fields))


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` are in descending order.

    What the rule leaves in sequences that are not full is placed anew, each piece where it fits
    best, as no later pieces will come to fill those gaps.
    """
    counts = np.zeros(capacity + 1)  # open sequences by residual gap
    opened: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for n, length in enumerate(lengths.tolist()):
        # Half the change of the sum of squares as a gap of left + length shrinks to left, for every left.
        # Long pieces come first, so a new sequence is opened only for a piece that fits nowhere.
        before, after = counts[length:], counts[: capacity - length + 1]
        change = np.where(before > 0, after - before + 1, np.inf)
        if before[0] > 0:
            change[0] = 0.5 - before[0]  # a full sequence is no longer counted
        left = int(change.argmin()) if before.any() else capacity - length
        gap = left + length
        if gap == capacity:
            number, made = made, made + 1
        else:
            number = opened[gap].pop()
            counts[gap] -= 1
        sequence[n], offset[n] = number, capacity - gap
        if left:
            opened[left].append(number)
            counts[left] += 1
    free = sorted(number for numbers in opened for number in numbers)
    gaps: list[tuple[int, int]] = []
    for n in np.flatnonzero(np.isin(sequence, free)).tolist():
        length = int(lengths[n])
        at = bisect_left(gaps, (length, -1))
        gap, number = gaps.pop(at) if at < len(gaps) else (capacity, free.pop(0) if free else made)
        made = max(made, number + 1)
        sequence[n], offset[n] = number, capacity - gap
        if gap > length:
            insort(gaps, (gap - length, number))
    return sequence, offset


def in_ranges(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``position``, the place of a piece among the stored ``pieces``, and ``group``, its range of them."""
    # The id has the partition's number above the lower 33 bits, and the row's place in it there.
    numbered = pieces.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33))
    parts = materialize(numbered.groupBy("part").agg(F.count("*").alias("pieces"), F.sum("length").alias("tokens")))
    total = parts.agg(F.sum("pieces").alias("pieces"), F.sum("tokens").alias("tokens")).first()
    size = max(1, min(GROUP_PIECES, RANGE_SEQUENCES * capacity * (total.pieces or 0) // (total.tokens or 1)))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    position = F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1)
    placed = numbered.join(F.broadcast(starts), "part").withColumn("position", position)
    return placed.withColumn("group", F.floor(F.col("position") / size)).drop("part", "row", "before")


def in_order(sequence: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Number sequences anew by the mean position of their pieces."""
    mean = np.bincount(sequence, position - position.min()) / np.bincount(sequence)
    return np.argsort(np.argsort(mean, kind="stable"))[sequence]


def pack(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False, order: Sequence[Column] = ()
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns a row for each piece of a document: ``doc_id``, ``piece`` (from 0), ``start`` (tokens
    of the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``ids`` if asked for, ``sequence_id`` and ``offset`` (its place there).  A null or
    empty text is a document of ``end_id`` alone.  Rows without ``doc_id`` and repeated rows are
    packed like others, each in its own place.

    With ``order``, columns of ``docs`` to sort by, ascending ``sequence_id`` follows that order:
    documents share sequences only with others of their range of :data:`RANGE_SEQUENCES` sequences.
    """
    rows = docs.orderBy(*order) if order else docs
    pieces = materialize(token_pieces(rows, tokenizer_file, capacity, end_id, with_ids))
    if order:
        dealt = in_ranges(pieces, capacity)
    else:
        groups = pieces.count() // GROUP_PIECES + 1
        dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    result = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def placed(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        if "position" in rows.column_names:
            sequence = in_order(sequence, rows["position"].to_numpy())
            rows = rows.drop_columns("position")
        number = (rows["group"][0].as_py() << 32) + sequence
        rows = rows.drop_columns("group")
        return rows.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    return dealt.groupBy("group").applyInArrow(placed, result)
