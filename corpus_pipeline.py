"""The corpus pipeline: documents in, packed training sequences out.

Each stage takes the documents that the stage before kept and returns documents, the
last one the places of their tokens in packed sequences. Every stage's result is
written to shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm import language_id, line_frequency, mixing, near_duplicates, packing
from tallyframe.llm.storage import stored
from tallyframe.sources.tables import load_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the word rules or consist of their host's boilerplate."""
    kept = line_frequency.judged_documents(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the corpus is labelled with."""
    return docs.join(language_id.documents_in_known_languages(docs), "doc_id", "left_semi")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_duplicates.duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source's share of words, repeating or leaving out text as the weights ask."""
    return mixing.mixed_texts(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all texts in sequences of 2048."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("language identification", language),
    ("near duplicates", near_dedup),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
