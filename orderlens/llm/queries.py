"""Corpus jobs over the tables of a folder: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    language_id,
    mixing,
    packing,
    pseudonyms,
    quality_classifier,
    quality_rules,
    simhash,
    source_divergence,
    token_counts,
    toxicity,
    url_filter,
    vector_search,
)
from orderlens.session import shared_dir
from orderlens.sources import versions
from orderlens.sources.tables import table_path

#: Hosts and paths that pages are taken from or not; the longest that fits decides.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near duplicates by the smallest id."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return simhash.near_duplicates(docs, shingle_words=4, max_distance=4).select("doc_id", "fingerprint", "component_id")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack every document into training sequences of at most 2048 tokens."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return packing.pack(docs, tokenizer_file(), capacity=2048, end_id=0)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read sources by weights 1, 2 and 3 that shift over the run, and give each document's share."""
    return mixing.mix(spark.read.parquet(table_path(base_dir, "documents")), mixing.CURRICULUM, most_passes=3)


def held_out(parts: int, part: int) -> Column:
    """Documents kept from learning: those whose hashed id leaves ``part`` when divided into ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    found = language_id.identify(docs, language_id.learn(docs.where(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "spans")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from four fifths of the labels."""
    docs, labels = (spark.read.parquet(table_path(base_dir, name)) for name in ("documents", "labels"))
    machine = toxicity.learn(docs, labels.where(~held_out(5, 0)).select("doc_id", F.col("toxic").alias("label")))
    return predicted(toxicity.score(docs, machine), held_out(5, 0), 0.5)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for quality, learning from three quarters of the labels."""
    docs, labels = (spark.read.parquet(table_path(base_dir, name)) for name in ("documents", "labels"))
    machine = quality_classifier.learn(docs, labels.where(~held_out(4, 2)).select("doc_id", F.col("quality").alias("label")))
    return predicted(quality_classifier.score(docs, machine), held_out(4, 2), 0.7)


def predicted(scores: DataFrame, held: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by counts and by its divergence from the corpus's languages."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return quality_rules.judge(docs, quality_rules.learn_references(docs))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one."""
    table = spark.read.parquet(table_path(base_dir, "embeddings"))
    vectors = table.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decide by its URL whether each page is taken."""
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    return url_filter.judge(pages, url_filter.rule_table(spark, URL_RULES))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on: ``PSEUDONYM_KEY`` or, where that is unset, a random one kept in the shared folder."""
    if own := os.environ.get("PSEUDONYM_KEY"):
        return own
    address = os.path.join(shared_dir(spark), "pseudonym_key")
    if not versions.versions(spark, address):
        versions.replace_table(spark.createDataFrame([(secrets.token_hex(32),)], "key string"), address)
    return spark.read.parquet(versions.versions(spark, address)[0]).first().key


def pseudonymous_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the personal data in its text replaced."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark)).select("doc_id", "text")


def source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the terms of all sources of each language."""
    return source_divergence.compare_sources(spark.read.parquet(table_path(base_dir, "documents")))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count every document's bytes and tokens, and tell which have more than 512 tokens."""
    return token_counts.count_tokens(spark.read.parquet(table_path(base_dir, "documents")), tokenizer_file(), limit=512)
