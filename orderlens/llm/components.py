"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of a link.

    ``links`` has columns ``src`` and ``dst``.  Alternating star operations: every node hands
    the smallest node it knows first to its larger neighbours and then to its smaller ones,
    until each component is a star around its smallest node.  That takes a number of rounds
    that grows with the logarithm of the longest path.  A node's neighbours are never gathered:
    their minimum is a partial aggregate, joined back to the links, and Spark splits a hot node.
    Each round is cut off by a checkpoint, so that a lost executor repeats one round at most.
    """
    stars = materialize(links.where("src <> dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("to")).distinct())
    before = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        larger = both.where("to > node").join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).where("node <> to")
        stars = materialize(smaller.unionByName(lowest.select("node", F.col("low").alias("to"))).distinct())
    roots = stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return stars.withColumnRenamed("to", "component").unionByName(roots)
