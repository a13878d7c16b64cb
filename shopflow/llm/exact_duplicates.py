"""Exact duplicates through recipes of content-defined chunks.

Every text is cut where its own characters say so, and becomes a recipe: the
ordered list of its chunks' 64-bit identifiers. Identifiers are verified, since
each distinct chunk is looked at once and one that names two different chunks
is found there. Documents are then compared by recipe, about a hundredth of
their size, so long texts are not moved to be grouped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import stored
from shopflow.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _characters(remainder: int) -> str:
    """A character class of the Latin-1 letters and signs whose code leaves ``remainder`` by 8."""
    return "[" + "".join(f"\\x{{{c:x}}}" for c in range(33, 256) if c % 8 == remainder) + "]"


#: A chunk ends at the first pair of such characters after 1,024 characters, or after 8,192.
CHUNK = rf"(?s).{{1024,8190}}?{_characters(1)}{_characters(6)}|.{{1,8192}}"


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     identify: Callable[[Column], Column] = lambda chunk: F.xxhash64(chunk)) -> DataFrame:
    """One row per row of ``documents``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after each run of ASCII white space
    becomes one space; a null text counts as empty. ``keep_id`` is the smallest
    id among equal texts and ``kept`` marks its row. Rows that repeat an id and
    text are all counted and get the same answer. A row without an id is
    counted but not kept. Other columns are not read.

    ``identify`` gives a chunk's identifier. Should it ever give two chunks the
    same one, the documents that hold such a chunk are compared by whole text.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    docs = documents.select(F.col(id_col).alias("id"), text.alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    recipes = stored(docs.select("id", F.unhex(F.sha2("text", 256)).alias("sha256"),
                                 F.transform(chunks, identify).alias("recipe"), F.lit("").alias("whole")), "recipes")
    distinct = docs.select(F.explode(chunks).alias("chunk")).select(identify(F.col("chunk")).alias("name"), "chunk").distinct()
    ambiguous = stored(distinct.groupBy("name").count().where("count > 1").select("name"), "ambiguous-chunks")
    if not ambiguous.isEmpty():
        unsure = recipes.select("id", F.explode("recipe").alias("name")).join(ambiguous, "name").select("id").distinct()
        marked = docs.join(unsure.withColumn("unsure", F.lit(True)), "id", "left")
        recipes = stored(marked.select("id", F.unhex(F.sha2("text", 256)).alias("sha256"), F.transform(chunks, identify).alias("recipe"),
                                       F.when(F.col("unsure"), F.col("text")).otherwise("").alias("whole")), "recipes")
    groups = (recipes.groupBy("recipe", "whole").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    keep = F.coalesce("keep_id", "id")
    return recipes.join(groups, ["recipe", "whole"], "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(keep == F.col("id"), F.lit(False)).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))


def document_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Exact duplicates among all stored documents, dropped rows included."""
    return exact_duplicates(read_table(spark, tables, "documents"))


#: The same answer over the table ``documents``, comparing whole texts.
EXACT_DUPLICATES_SQL = r"""
WITH normal AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normal WINDOW same AS (PARTITION BY text)
"""
