"""How far the sources of each language differ in their words.

One ``CountVectorizer`` turns documents into exact sparse count vectors. Its terms
carry their language, so it keeps a vocabulary per language in a single fit. The
vectors are summed per source, and sources are compared by the terms that they
hold: a term missing from a source has the same share there as all other missing
ones, so those are settled by their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.storage import stored
from shopflow.sources.tables import read_table

#: Terms are runs of ASCII letters and characters beyond ASCII. In UTF-8 bytes, A-Z
#: become a-z, and what parts terms becomes a space.
_PLAIN = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in bytes(range(256)).lower())
#: The largest vocabulary that the vectoriser takes: no term is cut for its rank.
ALL_TERMS = 2**31 - 1


#: Texts that a task takes apart at a time.
STEP = 200


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, terms``: the terms of texts, A-Z in lower case, each after its language and a NUL.

    A text without terms has the empty one.
    """
    for batch in batches:
        for start in range(0, len(batch), STEP):
            langs, sources, texts = batch.slice(start, STEP).columns
            plain = pa.array([text.as_py().translate(_PLAIN) for text in texts], pa.binary()).cast(pa.string())
            words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(plain))
            names = pc.binary_join_element_wise(langs.take(pc.list_parent_indices(words)), words.flatten(), "\0")
            yield pa.RecordBatch.from_arrays([langs, sources, pa.ListArray.from_arrays(words.offsets, names)], ["lang", "source", "terms"])


def _share(count: Column, total: Column, kept: Column) -> Column:
    """A term's smoothed share of a group's terms, in billionths, from 1."""
    return F.call_function("div", (count + 2).cast("decimal(20,0)") * 1_000_000_000, total + 2 * kept) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def term_counts(documents: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """``lang, source, term, count`` of all occurring kept terms, and the kept ``lang, term``.

    ``documents`` has ``lang``, ``source`` and ``text`` without nulls.
    """
    spark = documents.sparkSession
    docs = documents.select("lang", "source", F.col("text").cast("binary")).mapInArrow(_terms, "lang string, source string, terms array<string>")
    # The fit refuses an empty vocabulary, so an empty term is always frequent enough.
    marker = spark.range(min_documents).select(F.array(F.lit("")).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="counts", minDF=min_documents, vocabSize=ALL_TERMS).fit(
        docs.select("terms").union(marker))
    names = spark.createDataFrame(list(enumerate(model.vocabulary)), "number int, name string")
    kept = stored(names.select("number", F.regexp_extract("name", "(?s)^(.*)\0", 1).alias("lang"),
                               F.substring_index("name", "\0", -1).alias("term")).where("term <> ''"), "kept-terms")
    vector = F.unwrap_udt("counts")
    held = model.transform(docs).select("source", F.explode(F.arrays_zip(vector["indices"].alias("number"), vector["values"].alias("n"))).alias("held"))
    sums = held.groupBy("source", "held.number").agg(F.sum(F.col("held.n").cast("long")).alias("count"))
    return stored(sums.join(kept, "number").select("lang", "source", "term", "count"), "term-counts"), kept


def source_divergence(documents: DataFrame, min_documents: int = 10, top: int = 10, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    In part ``pair`` the items are the language's other sources and ``value`` is
    their distance: the sum over kept terms of ``(p - q)^2 div (p + q)``, where ``p``
    and ``q`` are the term's shares in billionths. Part ``term`` names the ``top`` terms
    that a source uses more than its language does, valued alike. Kept terms stand
    in at least ``min_documents`` documents of the language. Ranks start at 1 for the
    highest value, ties in the order of the items.

    Nulls count as empty strings, and an empty language or source is one like any
    other. A source without terms is compared by its smoothed shares; where a
    language keeps no term all distances are 0. Repeated rows count each time.
    """
    docs = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(name)
                              for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts, kept_terms = term_counts(docs, min_documents)
    sizes = kept_terms.groupBy("lang").agg(F.count("*").alias("kept"))
    held = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("held"))
    groups = (docs.select("lang", "source").distinct().join(held, ["lang", "source"], "left").join(sizes, "lang", "left")
              .fillna(0, ["total", "held", "kept"])
              # Without kept terms nothing is summed, and 1 stands for a share that is never used.
              .withColumn("missing", F.when(F.col("kept") > 0, _share(F.lit(0), F.col("total"), F.col("kept"))).otherwise(1)))
    groups = stored(groups, "term-groups")
    by_lang = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    shares = stored(
        counts.withColumn("lang_count", F.sum("count").over(Window.partitionBy("lang", "term")))
        .join(groups, ["lang", "source"]).join(by_lang, "lang")
        .select("lang", "source", "term", "missing", _share(F.col("count"), F.col("total"), F.col("kept")).alias("p"),
                _share(F.col("lang_count"), F.col("lang_total"), F.col("kept")).alias("q")), "term-shares")

    telling = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    terms = telling.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)

    others = groups.select("lang", F.col("source").alias("item"), F.col("missing").alias("item_missing"), F.col("held").alias("item_held"))
    pairs = groups.join(others, "lang").where("source <> item")
    # Every term of a source against a source without it, by how often a share occurs.
    alone = (shares.groupBy("lang", "source", "p").count().join(others, "lang").where("source <> item").groupBy("lang", "source", "item")
             .agg(F.sum(F.col("count") * _distance(F.col("p"), F.col("item_missing"))).alias("alone")))
    # Terms that both hold were taken for missing twice; this puts them right.
    other = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("r"), F.col("missing").alias("item_missing"))
    p, r, no_p, no_r = (F.col(c) for c in ("p", "r", "missing", "item_missing"))
    both = (shares.join(other, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item")
            .agg(F.sum(_distance(p, r) - _distance(p, no_r) - _distance(no_p, r) + _distance(no_p, no_r)).alias("both")))
    key = ["lang", "source", "item"]
    swapped = [F.col("lang"), F.col("item").alias("source"), F.col("source").alias("item")]
    distances = (
        pairs.join(alone, key, "left").join(alone.select(*swapped, F.col("alone").alias("item_alone")), key, "left")
        .join(both.union(both.select(*swapped, "both")), key, "left").fillna(0, ["alone", "item_alone", "both"])
        .select(*key, (F.col("alone") + F.col("item_alone") + F.col("both")
                       + (F.col("kept") - F.col("held") - F.col("item_held")) * _distance(no_p, no_r)).alias("value"))
        .withColumn("rank", F.row_number().over(ranked)))
    return (distances.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def document_source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Distances between the sources of all stored documents, and their telling terms."""
    return source_divergence(read_table(spark, tables, "documents"))
