"""A training corpus from stored documents, in five stages.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns them as token ids. ``run`` applies all of
them, writing every stage's result so that the next starts from files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.byte_pairs import RANK_FILE, Tokenizer
from shopflow.llm.exact_duplicates import exact_duplicates
from shopflow.llm.folds import known_labels
from shopflow.llm.mixing import mix_to_targets
from shopflow.llm.near_duplicates import near_duplicates
from shopflow.llm.quality import quality_scores
from shopflow.llm.storage import small_side, stored
from shopflow.sources.tables import read_table


def numbered(docs: DataFrame) -> DataFrame:
    """``row_id``, a number that no other row has and that stays the same, and the row as ``doc``.

    It is the document's id if all rows have one of their own. Otherwise rows are
    numbered in the order of id and text, those without an id last. Columns of ``docs``
    may have any name, since they all stay inside ``doc``.
    """
    whole, own = docs.select(F.struct("*").alias("doc")), F.col("doc.doc_id")
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return whole.select(own.alias("row_id"), "doc")
    # The place parts equal rows, so that many of them do not meet in one task.
    placed = whole.withColumn("place", F.monotonically_increasing_id())
    ordered = placed.orderBy(own.asc_nulls_last(), F.xxhash64("doc.text"), "place")
    return stored(ordered.select(F.monotonically_increasing_id().alias("row_id"), "doc"), "numbered")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of numbered ``rows`` but for those in ``dropped``."""
    return rows.join(small_side(stored(dropped.select("row_id"), "dropped")), "row_id", "left_anti").select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept.

    Null and empty texts are scored like others, by their statistics. Rows that repeat
    a document stay or go together. Without labels every document stays.
    """
    rows = numbered(docs)
    labels = rows.select("row_id", "doc.doc_id").join(known_labels(spark, sf_dir), "doc_id")
    return without(rows, quality_scores(rows.select("row_id", "doc.text"), labels, id_col="row_id").where("score < 0.5"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of equal texts; null and empty texts are one group."""
    rows = numbered(docs)
    return without(rows, exact_duplicates(rows.select("row_id", "doc.text"), id_col="row_id").where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates; texts without words all stay."""
    rows = numbered(docs)
    return without(rows, near_duplicates(rows.select("row_id", "doc.text"), id_col="row_id").where("not kept"))


def mixed_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of rarer languages repeated until the weights hold.

    Documents without a language teach none and are told by their text; those without
    words stay once or more, like others of their likely language.
    """
    rows = numbered(docs)
    taught = rows.select(F.col("row_id").alias("id"), "doc.text", F.col("doc.lang").alias("domain"))
    rates = mix_to_targets(rows.select("row_id", "doc.text"), taught, id_col="row_id")
    repeated = stored(rates.where("copies > 1").select("row_id", "copies"), "repeated")
    counted = rows.join(small_side(repeated), "row_id", "left")
    return counted.select("doc", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))).select("doc.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of texts, with their number and whether they decode to the text; a null text has none."""
    coded = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)).replace_texts(docs)
    return coded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", without_exact_copies),
    ("near duplicates", without_near_copies),
    ("language mix", mixed_languages),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored documents after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
