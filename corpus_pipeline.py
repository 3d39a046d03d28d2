"""From raw documents to training sequences.

Every stage gets what the one before it kept, written as Parquet and read again, so that a run
that fails can go on from there.  Null and empty texts, repeated rows and rows without ``doc_id`` are
treated as each stage's operator says; without documents there are no sequences.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import mixing, packing, pseudonyms, quality_classifier, queries, simhash
from orderlens.session import shared_dir
from orderlens.sources import versions
from orderlens.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn quality from the labelled documents and drop those that score low."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.keep_good(docs, quality_classifier.learn(docs, labels), threshold=0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give personal data pseudonyms of the same format."""
    return pseudonyms.pseudonymise(docs, queries.pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and order the documents so that each source meets its share over the run."""
    return mixing.in_training_order(docs, mixing.mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token ids of all documents in sequences of at most 2048, numbered in training order.

    The documents were written in that order, so it is the one of their files and of the rows in them.
    """
    file = F.col("_metadata.file_name")
    # Numbers of files have five digits or, from 100,000 on, more.
    order = [F.length(file), file, F.col("_metadata.row_index")]
    return packing.pack(docs, queries.tokenizer_file(), capacity=2048, end_id=0, with_ids=True, order=order)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("keep good documents", keep_good_documents),
    ("drop near duplicates", drop_near_duplicates),
    ("replace personal data", replace_personal_data),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply the stages to the documents of ``sf_dir``; returns the packed pieces with their token ids.

    What each stage keeps is stored in ``folder``, a new one in the shared folder unless given.  A run
    that stopped goes on where it was when it is given the same folder again.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = folder or os.path.join(shared_dir(spark), f"corpus-{uuid.uuid4().hex[:12]}")
    for number, (_, stage) in enumerate(STAGES):
        address = os.path.join(folder, str(number))
        if not versions.versions(spark, address):
            version = versions.new_version(spark, address)
            stage(spark, docs, sf_dir).write.parquet(version)
            versions.publish(spark, version)
        docs = spark.read.parquet(versions.current(spark, address))
    return docs
