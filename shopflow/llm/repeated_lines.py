"""Lines that many documents repeat, such as menus, notices and license headers.

Long lines are hashed and dealt to tasks by ranges of hashes, those of one hash
sorted by document and position, the last document first. A pass over each range
then sees at once which document keeps a line and which repeat it. Texts take no part
in this: what comes back per document is a bitmap with one bit per line.

A line that fills more than about a ten-thousandth of all lines would make its range too
long. There can be at most ten thousand of those, so they are summed up before any
shuffle, and their verdict goes to the lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.storage import stored
from shopflow.sources.tables import read_table

WHITE_SPACE = " \t\n\v\f\r"
#: Lines looked at to find the very common ones, and how often these stand among them.
SAMPLE, COMMON = 1_000_000, 100


def _document(id_col: str, text_col: str) -> Column:
    """What tells documents apart and orders them: the id, then a hash of the text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("digest"))


def long_lines(documents: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """``a, b`` (128 bits of hash), ``document`` and ``position`` of lines with ``min_chars`` characters or more."""
    # Lower-casing the whole text at once is cheaper than line by line.
    plain = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    lines = documents.select(_document(id_col, text_col).alias("document"), F.posexplode(F.split(plain, "\n", -1)).alias("position", "line"))
    key = F.trim("line", F.lit(WHITE_SPACE))
    return lines.where(F.length(key) >= min_chars).select(
        F.xxhash64(key).alias("a"), F.xxhash64(F.lit("b"), key).alias("b"), "document", "position")


def repeats(lines: DataFrame, min_documents: int) -> DataFrame:
    """``document, position`` of the lines that a later document holds too, if ``min_documents`` hold them."""
    share = SAMPLE / max(lines.count(), SAMPLE)
    sample = lines.where(F.pmod(F.xxhash64("document", "position"), F.lit(2**40)) < int(share * 2**40))
    common = stored(sample.groupBy("a", "b").count().where(F.col("count") >= COMMON).select("a", "b"), "common-lines")

    verdicts = (lines.join(F.broadcast(common), ["a", "b"]).groupBy("a", "b")
                .agg(F.max("document").alias("last"), F.count_distinct("document").alias("holders"))
                .where(F.col("holders") >= min_documents))
    of_common = lines.join(F.broadcast(verdicts), ["a", "b"]).where("document <> last")

    order = [F.col("a"), F.col("b"), F.col("document").desc(), F.col("position")]
    ranges = lines.join(F.broadcast(common), ["a", "b"], "left_anti").repartitionByRange("a", "b").sortWithinPartitions(*order)
    same = Window.partitionBy("a", "b")
    of_others = (ranges.withColumn("holder", F.dense_rank().over(same.orderBy(*order[2:3])))
                 .withColumn("holders", F.max("holder").over(same))
                 .where((F.col("holder") > 1) & (F.col("holders") >= min_documents)))
    return of_common.select("document", "position").union(of_others.select("document", "position"))


def line_bitmaps(documents: DataFrame, min_chars: int = 20, min_documents: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``document`` and ``keep``, for every document that loses lines.

    ``keep`` has a bit per line, 64 to a number, the first line lowest; numbers after the
    last lost line are left out. Lines are equal when they are so without white space at
    their ends and with A-Z in lower case. Of at least ``min_chars`` characters and in at least
    ``min_documents`` documents, they stay in the document with the largest id alone, there
    each time they occur.

    A missing id is smaller than any other, and equal ids are ordered by a hash of the text.
    Rows that repeat id and text are one document.
    """
    lost = repeats(stored(long_lines(documents, min_chars, id_col, text_col), "long-lines"), min_documents)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position") % 64)
    words = lost.groupBy("document", F.expr("position div 64").cast("int").alias("word")).agg(F.bit_or(bit).alias("lost"))
    by_word = words.groupBy("document").agg(F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("lost")))).alias("kept"),
                                            F.max("word").alias("last"))
    keep = F.transform(F.sequence(F.lit(0), F.col("last")), lambda word: F.coalesce(F.element_at("kept", word), F.lit(-1).cast("long")))
    return by_word.select("document", keep.alias("keep"))


def without_repeated_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Id, ``kept_text``, ``n_lines`` and ``n_dropped`` of every row, by the rules of ``line_bitmaps``.

    A null text counts as empty, which is one empty line. Other columns are not read.
    """
    bitmaps = line_bitmaps(documents, min_chars, min_documents, id_col, text_col)
    rows = documents.select(_document(id_col, text_col).alias("document"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = F.split("text", "\n", -1)

    def stays(_: Column, position: Column) -> Column:
        word = F.coalesce(F.get("keep", (position / 64).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(word, position % 64) == 1

    # Texts that lose nothing are not taken apart.
    kept = F.when(F.col("keep").isNotNull(), F.filter(lines, stays))
    joined = rows.join(bitmaps, "document", "left").select("document.id", "text", F.size(lines).cast("long").alias("n_lines"), kept.alias("kept"))
    return joined.select(F.col("id").alias(id_col), F.coalesce(F.array_join("kept", "\n"), "text").alias("kept_text"), "n_lines",
                         F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per stored document its lines, those dropped as repeats, and a digest of what stays."""
    rows = without_repeated_lines(read_table(spark, tables, "documents"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


#: The same answer over the table ``documents``, comparing whole lines.
REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place FROM documents),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
repeated AS (
  SELECT key, max(doc_id) AS last FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (
  SELECT k.*, coalesce(doc_id <> last, false) AS dropped FROM keyed k LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count_if(dropped)::BIGINT AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
