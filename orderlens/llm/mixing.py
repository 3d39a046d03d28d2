"""Mixing sources to target weights over the course of a training run.

Each source has a schedule of weights by phase.  Its integral says how many words the source
gives, its shape when: the running total a source is due at time ``t`` is inverted to give every
document the time at which its words are called for, and sorting by that time yields the
curriculum.  A source whose target exceeds its size is read again from its start.

All of this is Spark SQL.  A source's running total is built from blocks: documents are dealt to
blocks by a hash, so a source that holds a third of the corpus is summed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.slicing import null_safe_join
from orderlens.session import materialize

#: Passes over a source at most.
MOST_PASSES = 3
#: Size classes for each doubling of the size, among documents that close a source's gap.
SIZE_CLASSES = 6
#: Documents of a block, whose running total one task takes.
BLOCK_DOCUMENTS = 4096
WHITE = "\\t\\n\\x0B\\f\\r "
#: Weights of the sources in order, repeating, for each third of the run; their means are 1, 2 and 3.
CURRICULUM = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.5, 3.0, 3.5))


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    words = F.size(F.split(F.regexp_replace(text, f"^[{WHITE}]+|[{WHITE}]+$", ""), f"[{WHITE}]+"))
    return F.when(text.rlike(f"[^{WHITE}]"), words).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, curriculum: Sequence[Sequence[float]], most_passes: int) -> DataFrame:
    """Words each source should give: the total shared by weight, at most ``most_passes`` times its size.

    ``sizes`` has ``source`` and ``source_size``.  What capped sources can't give is shared by the others.
    With sources in order of size per weight, the first ones are capped, and one sum over the capped and
    one over the others tell from where on a common rate holds.
    """
    schedule = F.array(*(F.array(*(F.lit(float(w)) for w in phases)) for phases in curriculum))
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    place = (F.row_number().over(by_name) - 1) % len(curriculum) + 1
    weighed = sizes.withColumn("phases", F.element_at(schedule, place.cast("int")))
    mean = F.aggregate("phases", F.lit(0.0), lambda total, w: total + w) / F.size("phases")
    weighed = weighed.withColumn("weight", mean)
    cap = F.col("source_size") * float(most_passes)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(
        order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    common = weighed.withColumn("rate", rate).withColumn("free", F.col("rate") * F.col("weight") <= cap)
    shared = F.max(F.when(F.col("free"), F.col("rate"))).over(everything)
    return common.select("source", "source_size", "phases", F.least(cap, F.coalesce(shared, F.lit(0.0)) * F.col("weight")).alias("target"))


def due_time(words: Column, target: Column, phases: Column) -> Column:
    """Time from 0 to 1 at which a source is due to have given ``words`` of its ``target``."""
    count = F.size(phases)
    total = F.aggregate(phases, F.lit(0.0), lambda a, w: a + w)
    wanted = F.try_divide(words, target) * total
    start = F.struct(F.lit(0.0).alias("time"), F.lit(0.0).alias("given"))

    def phase(state: Column, weight: Column) -> Column:
        used = F.greatest(F.lit(0.0), F.least(weight, wanted - state["given"]))
        time = F.when(weight > 0, F.try_divide(used, weight)).when(wanted > state["given"], 1.0).otherwise(0.0)
        return F.struct((state["time"] + time / count).alias("time"), (state["given"] + weight).alias("given"))

    return F.aggregate(phases, start, phase)["time"]


def with_words_before(dealt: DataFrame, words: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``words`` over the rows of a source before each, by ``block``, then ``order``."""
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("source", "block").agg(F.sum(words).alias("words"))
    starts = starts.select("source", "block", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce(F.sum(words).over(within), F.lit(0))
    summed = null_safe_join(dealt.withColumn("own", own), starts, ["source", "block"])
    return summed.withColumn(name, F.col("start") + F.col("own")).drop("own", "start")


def with_begin(sized: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deal documents to blocks and add ``begin``: the words of a document's source that come before it."""
    blocks = sizes.select("source", F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("blocks"))
    dealt = null_safe_join(sized, blocks, ["source"]).withColumn("block", F.pmod("draw", "blocks"))
    return with_words_before(dealt, "size", ("draw", "doc_id", "size"), "begin").drop("draw", "blocks")


def fits(most_passes: int) -> Column:
    """Whether a document may be read once more within its source's ``gap``."""
    return (F.col("size") > 0) & (F.col("size") <= F.col("gap")) & (F.size("starts") < most_passes)


def open_gaps(read: DataFrame, most_passes: int) -> DataFrame:
    """Sources with documents that fit what is missing to the target.

    Gives the missing words as ``gap``, the source's median document as ``usual``, and as ``least``
    how often those of the fitting documents were read that were read least.
    """
    given = F.sum(F.col("size") * F.size("starts"))
    usual = F.median(F.when(F.col("size") > 0, F.col("size")))
    gaps = read.groupBy("source").agg((F.first("target") - given).alias("gap"), usual.alias("usual"))
    fitting = null_safe_join(read, gaps, ["source"]).where(fits(most_passes))
    least = F.min(F.size("starts")).alias("least")
    return materialize(fitting.groupBy("source").agg(F.first("gap").alias("gap"), F.first("usual").alias("usual"), least))


def with_more_documents(read: DataFrame, most_passes: int) -> DataFrame:
    """Read on in sources that a long document stopped, until each lacks less than a usual document.

    Each round goes once more through the documents that fit, those read least, in the source's
    order.  It reads one document at least, and what then stops it is too long for the next round.
    """
    while not (gaps := open_gaps(read, most_passes).where("gap >= usual")).isEmpty():
        offered = fits(most_passes) & (F.size("starts") == F.col("least"))
        dealt = null_safe_join(read, gaps, ["source"]).withColumn("offered", F.when(offered, F.col("size")).otherwise(0))
        summed = with_words_before(dealt, "offered", ("begin", "size"), "before")
        taken = (F.col("offered") > 0) & (F.col("before") + F.col("offered") <= F.col("gap"))
        start = F.col("target") - F.col("gap") + F.col("before")
        starts = F.when(taken, F.array_append("starts", start)).otherwise(F.col("starts"))
        read = materialize(summed.withColumn("starts", starts).select(*read.columns))
    return read


def with_last_documents(read: DataFrame, most_passes: int) -> DataFrame:
    """Close each source's last gap: of the documents read least, take the longest that fits, then the next.

    One document of each size class is on offer, so that a source's choice fits in one row.
    """
    fitting = null_safe_join(read, open_gaps(read, most_passes), ["source"])
    fitting = fitting.where(fits(most_passes) & (F.size("starts") == F.col("least")))
    offered = fitting.groupBy("source", F.floor(F.log2("size") * SIZE_CLASSES).alias("class")).agg(
        F.max(F.struct("size", "begin")).alias("document"), F.first("gap").alias("gap")
    )
    none = F.array().cast("array<struct<begin:bigint,gap:double>>")
    start = F.struct(F.first("gap").alias("gap"), none.alias("taken"))

    def take(state: Column, document: Column) -> Column:
        own = F.struct(document["begin"].alias("begin"), state["gap"].alias("gap"))
        taken = F.struct((state["gap"] - document["size"]).alias("gap"), F.array_append(state["taken"], own).alias("taken"))
        return F.when(document["size"] <= state["gap"], taken).otherwise(state)

    longest_first = F.sort_array(F.collect_list("document"), asc=False)
    added = offered.groupBy("source").agg(F.aggregate(longest_first, start, take)["taken"].alias("added"))
    own = F.filter(F.col("added"), lambda a: (F.col("size") > 0) & (a["begin"] == F.col("begin")))
    more = F.transform(own, lambda a: F.col("target") - a["gap"])
    starts = F.when(F.col("added").isNull(), F.col("starts")).otherwise(F.concat("starts", more))
    return null_safe_join(read, added, ["source"]).withColumn("starts", starts)


def mix(docs: DataFrame, curriculum: Sequence[Sequence[float]] = CURRICULUM, most_passes: int = MOST_PASSES) -> DataFrame:
    """Decide how often and when each document is read, so that every source meets its target.

    ``curriculum`` holds positive weights by phase for the sources in order of their names' code
    points, null last, and repeats if there are more sources.  A source is read in a random but
    repeatable order.  Where a document is too long for what is missing, shorter ones after it are
    read instead, and the last gap is closed by the few documents that fit it best.

    Returns for every row of ``docs``: ``doc_id``, ``size`` (words, 0 for a null text),
    ``source_size``, ``target``, ``taken`` (words read, repeats counted), ``text_hash`` and ``times`` (one
    for each reading, 0 to 1), sorted by the first of them, unread documents last.  A document
    without words is not read.  Rows without ``doc_id`` take part like others.
    """
    text_hash, draw = F.xxhash64("text").alias("text_hash"), F.xxhash64("doc_id", "text").alias("draw")
    sized = materialize(docs.select("doc_id", "source", text_hash, draw, word_count(F.col("text")).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sizes.drop("documents"), curriculum, most_passes)
    # Pass n over a source begins after n times its size; a document is read in each pass that reaches its end.
    passes = F.floor((F.col("target") - F.col("begin") - F.col("size")) / F.greatest("source_size", F.lit(1))) + 1
    readings = F.when(F.col("size") > 0, F.greatest(passes, F.lit(0))).otherwise(0).cast("int")
    numbers = F.when(F.col("readings") > 0, F.sequence(F.lit(0), F.col("readings") - 1)).otherwise(F.array().cast("array<int>"))
    # For each reading of a document, the words its source has given before.
    starts = F.transform(numbers, lambda n: (F.col("begin") + n * F.col("source_size")).cast("double"))
    begun = null_safe_join(with_begin(sized, sizes), targets, ["source"]).withColumn("readings", readings)
    read = materialize(begun.withColumn("starts", starts).drop("readings"))
    taken = (F.col("size") * F.size("starts")).alias("taken")
    times = F.transform("starts", lambda start: due_time(start, F.col("target"), F.col("phases"))).alias("times")
    closed = with_last_documents(with_more_documents(read, most_passes), most_passes)
    decided = closed.select("doc_id", "size", "source_size", "target", taken, "text_hash", times)
    return decided.orderBy(F.get("times", F.lit(0)).asc_nulls_last(), "doc_id")


def in_training_order(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` reads them, sorted by when; the columns of ``docs``.

    Rows that agree in ``doc_id`` and text are read alike.
    """
    key = F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.col("text_hash"))
    times = mixed.where(F.size("times") > 0).groupBy(key.alias("key")).agg(F.max("times").alias("times"))
    own = F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64("text"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), own.alias("key"))
    return rows.join(times, "key").select("row", F.explode("times").alias("time")).orderBy("time").select("row.*")
