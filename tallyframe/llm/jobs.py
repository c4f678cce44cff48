"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (
    filter_audit,
    language_id,
    line_frequency,
    log_bilinear,
    merkle,
    mixing,
    near_duplicates,
    nn_descent,
    packing,
    sharding,
    token_files,
    toxicity,
    warc,
)
from tallyframe.sources.tables import load_table


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return line_frequency.judged_documents(load_table(spark, tables_dir, "documents"))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents shuffled into 40 shards, with the place of each."""
    return sharding.shuffled_shards(load_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 2048 tokens."""
    return packing.packed_documents(load_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the weighted mix of sources takes from each document."""
    return mixing.mixed_documents(load_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.identified_documents(load_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record after a round trip through web archives."""
    return warc.archived_pages(load_table(spark, tables_dir, "pages"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.judged_documents(
        load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under the language model and under word frequencies."""
    return log_bilinear.scored_documents(load_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.duplicate_groups(load_table(spark, tables_dir, "documents"), width=4)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    return nn_descent.nearest(load_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in token files, read back from them."""
    return token_files.encoded_documents(load_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from the documents in every order, by language."""
    return filter_audit.audited_filters(
        load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents, held against a copy in which a seventh has a wrong length."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found = {"n_chars": F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    return merkle.manifest(load_table(spark, tables_dir, "documents"), found=found)
