"""Held-out accuracy over stored documents, and odd rows."""

import os

import numpy as np
import pytest

from shopflow.llm.language import document_languages, identify_languages
from shopflow.llm.quality import document_quality, quality_scores
from shopflow.llm.toxicity import document_toxicity, fit_non_negative, toxicity_scores


@pytest.mark.parametrize("score, label, least", [(document_quality, "quality", 0.97), (document_toxicity, "toxic", 0.93)])
def test_held_out_labels(spark, sf001, score, label, least):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = score(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r[label] for r in rows]) >= least and all(0 <= r.score <= 1 for r in rows)


def test_held_out_languages(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(documents, "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) >= 0.97


def test_languages_of_odd_rows(odd, documents, spark):
    out = {r.doc_id: r.lang_pred for r in identify_languages(odd, documents(["some words here and there"])).collect()}
    assert len(out) == 10 and {out[k] for k in (1, 2, 3)} == {"und"} and {out[k] for k in (4, 6, 8, 9, None)} == {"en"}
    assert {r.lang_pred for r in identify_languages(odd, odd.limit(0)).collect()} == {"und"}


@pytest.mark.parametrize("score, column", [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_scores_of_odd_rows(spark, odd, score, column):
    for labels in ([], [(1, 1), (2, 0), (4, None), (9, 0), (77, 1)], [(9, 1)]):
        rows = score(odd, spark.createDataFrame(labels, f"doc_id long, {column} int")).collect()
        assert len(rows) == 10 and all(0 <= r.score <= 1 for r in rows)
    assert score(odd.limit(0), spark.createDataFrame([(1, 1)], f"doc_id long, {column} int")).count() == 0


def test_unlabelled_examples_are_corrected_by_the_prior():
    rng = np.random.default_rng(4)
    toxic = np.zeros((1000, 2), np.float32)
    toxic[:, 0] = rng.random(1000) < 0.9
    mixed = np.zeros((5000, 2), np.float32)
    mixed[:1000, 0] = rng.random(1000) < 0.9
    mixed[:, 1] = rng.random(5000) < 0.5
    weights = fit_non_negative(toxic, mixed, 0.2)
    assert weights[0] + weights[-1] > 1 and weights[-1] < -1
