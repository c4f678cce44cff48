"""Learned operators on documents that they did not learn from."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyframe.llm import jobs
from tallyframe.sources.tables import load_table


def test_toxic_documents_are_found_among_unseen_ones(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    labels = load_table(spark, tables, "labels").select("doc_id", "toxic")
    unseen = jobs.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").where("toxic is not null")
    rates = {r.toxic: r.found for r in unseen.groupBy("toxic").agg(F.avg("predicted").alias("found")).collect()}
    assert rates[1] >= 0.8 and rates[0] <= 0.02


def test_language_model_predicts_unseen_documents(spark, data_dir):
    scores = jobs.language_model_scores(spark, os.path.join(data_dir, "sf0.1")).where("held_out")
    n, base, score = scores.agg(F.sum("n_tokens"), F.sum("base_score"), F.sum("score")).first()
    assert score / n > base / n + 0.3
