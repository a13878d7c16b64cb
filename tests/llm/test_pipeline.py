"""The corpus pipeline over the smallest stored documents."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_each_stage_works_on_what_the_last_one_kept(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs.count()
    out = corpus_pipeline.run(spark, root)
    rows = out.collect()
    assert 0 < len({r.doc_id for r in rows}) < before and all(r.round_trip for r in rows)
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, empty, root).columns == docs.columns and stage(spark, empty, root).count() == 0


def test_one_row_of_each_text_stays_whatever_its_id(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    first, second, third = (" ".join(f"{name}{k}" for k in range(40)) for name in ("oak", "elm", "fir"))
    rows = [(1, first), (1, first), (1, second), (2, second), (None, third), (None, third), (None, first), (3, "ash")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    for stage in (corpus_pipeline.without_exact_copies, corpus_pipeline.without_near_copies):
        kept = {(r.doc_id, r.text) for r in stage(spark, docs, root).collect()}
        assert kept == {(1, first), (1, second), (None, third), (3, "ash")} and stage(spark, docs, root).count() == 4


def test_rejected_documents_without_an_id_go(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    good = {r.text for r in corpus_pipeline.good_quality(spark, docs, root).select("text").collect()}
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long")).union(docs)
    rows = corpus_pipeline.good_quality(spark, nameless, root).select("text").collect()
    assert {r.text for r in rows} == good and len(rows) < nameless.count()


def test_documents_may_have_columns_of_any_name(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in ("oak", "elm", "fir")]
    rows = [(1, texts[0], "en", "a"), (1, texts[0], "en", "b"), (2, texts[1], "de", "c"), (3, None, None, "d"), (4, "", "en", "e")]
    for names in ("digest string", "row_id string", "copies string", "doc string", "token_ids string"):
        docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {names}")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, root)
            assert out.columns == docs.columns and {r[3] for r in out.collect()} <= set("abcde"), name
    coded = corpus_pipeline.token_ids(spark, docs, root)
    assert coded.columns == ["doc_id", "lang", "token_ids", "round_trip", "n_tokens"] and all(r.round_trip for r in coded.collect())
    assert corpus_pipeline.token_ids(spark, docs.limit(0), root).count() == 0
