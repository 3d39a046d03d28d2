"""Allow and block lists of URLs, looked up in Bloom filter cascades.

A rule names a host and the start of a path, as ``example.com/en/``; it fits the host, its
subdomains and all paths that start so.  The longest rule that fits decides.

Every part of a URL that a rule could name is a key.  A cascade holds the listed keys in a first
Bloom filter, the corpus's other keys that this one mistakes for them in a second, the listed keys
that the second mistakes in a third, and so on until no mistake is left.  So within the corpus
membership is exact, though a lookup only reads a few bits: the pages are joined with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import materialize

#: Bits a key takes and hash functions of the first filter; later ones let half of what they don't hold pass.
FIRST = (10, 7)
LATER = (1.5, 1)
#: A filter's bits are kept in ASCII characters, which Spark turns back into numbers.
CHARACTER_BITS = 7
CHUNK = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Filter:
    """Bits of a Bloom filter; its number in the cascade seeds the hashes."""

    bits: bytes
    size: int
    hashes: int
    number: int

    def holds(self, key: Column) -> Column:
        found = F.lit(True)
        for position in positions(key, self.size, self.hashes, self.number):
            character = F.ascii(F.substring(F.lit(self.bits), (position / CHARACTER_BITS).cast("int") + 1, F.lit(1)).cast("string"))
            found &= F.call_function("shiftright", character, (position % CHARACTER_BITS).cast("int")).bitwiseAND(1) == 1
        return found


def positions(key: Column, size: int, hashes: int, number: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(number), F.lit(n)), F.lit(size)) for n in range(hashes)]


def build_filter(keys: DataFrame, count: int, number: int) -> Filter:
    """A Bloom filter of the column ``key``; Spark sets its bits and the driver gets them packed."""
    per_key, hashes = FIRST if number == 0 else LATER
    size = max(64, math.ceil(count * per_key))
    bit = keys.select(F.explode(F.array(*positions(F.col("key"), size, hashes, number))).alias("bit"))
    slot = (F.col("bit") / CHARACTER_BITS).cast("long")
    own = F.call_function("shiftleft", F.lit(1), (F.col("bit") % CHARACTER_BITS).cast("int"))
    packed = bit.groupBy(slot.alias("slot")).agg(F.bit_or(own).alias("bits"))
    every = keys.sparkSession.range(size // CHARACTER_BITS + 1).withColumnRenamed("id", "slot").join(packed, "slot", "left")
    character = F.struct("slot", F.char(F.coalesce("bits", F.lit(0))).alias("c"))
    chunks = every.groupBy((F.col("slot") / CHUNK).cast("long").alias("chunk")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(character)), lambda x: x["c"]), "").alias("text")
    )
    return Filter("".join(r.text for r in chunks.orderBy("chunk").collect()).encode("ascii"), size, hashes, number)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Filter]:
    """Filters that tell ``listed`` keys from all others of ``universe`` without error.

    Both have a column ``key``.  A cascade takes some ten bits for each listed key, which is all
    that reaches the driver and the tasks, however large the universe.
    """
    held, filters = materialize(listed.distinct()), []
    others = universe.join(held, "key", "left_anti")
    while count := held.count():
        filters.append(build_filter(held, count, len(filters)))
        mistaken = materialize(others.where(filters[-1].holds(F.col("key"))).distinct())
        held, others = mistaken, held
    return filters


def is_listed(key: Column, cascade: Sequence[Filter]) -> Column:
    """Whether a key of the universe is listed: an even number of filters in a row hold it, counted from 0, or none."""
    listed = F.lit(False)
    for own in reversed(cascade):
        listed = own.holds(key) & ~listed
    return listed


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(after, F.length(host) + 1), "^[^?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def labels_of(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def possible_rules(host: Column, path: Column, host_labels: int, path_lengths: Iterable[int]) -> Column:
    """All keys of a URL: its host's last labels, up to ``host_labels``, with each start of its path that some rule is as long as."""
    numbers = F.filter(F.sequence(F.lit(1), F.lit(host_labels)), lambda n: n <= labels_of(host))
    hosts = F.transform(numbers, lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL.

    ``rules`` has ``rule`` (host in lower case and start of the path) and ``verdict`` (``allow`` or
    ``block``); rows with a null are ignored, and a rule under both verdicts blocks.  Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (then the
    default).  A null URL, or one without ``://``, has an empty host and path, and no rule fits.  Repeated rows are judged alike.
    """
    rules = materialize(rules.where("rule is not null and verdict in ('allow', 'block')").select("rule", "verdict"))
    start = F.length(F.substring_index("rule", "/", 1))
    lengths = sorted(r[0] for r in rules.select(F.length("rule") - start).distinct().collect())
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    host_labels = rules.select(F.max(labels_of(F.substring_index("rule", "/", 1)))).first()[0]
    keys = possible_rules(F.col("host"), F.col("path"), host_labels, lengths) if lengths else F.array().cast("array<string>")
    universe = split.select(F.explode(keys).alias("key"))
    cascades = {v: build_cascade(rules.where(F.col("verdict") == v).select(F.col("rule").alias("key")), universe) for v in ("block", "allow")}

    def longest(verdict: str) -> Column:
        fitting = F.filter(keys, lambda key: is_listed(key, cascades[verdict]))
        return F.aggregate(fitting, F.lit(""), lambda best, key: F.when(F.length(key) > F.length(best), key).otherwise(best))

    found = split.withColumns({v: longest(v) for v in cascades})
    blocked = F.length("block") >= F.length("allow")
    rule = F.nullif(F.when(blocked, F.col("block")).otherwise(F.col("allow")), F.lit(""))
    verdict = F.when(rule.isNull(), default).when(blocked, "block").otherwise("allow")
    return found.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))


def rule_table(spark: SparkSession, verdicts: dict[str, str]) -> DataFrame:
    """Rules given as a dictionary of rule and verdict."""
    return spark.createDataFrame(list(verdicts.items()), "rule string, verdict string")
