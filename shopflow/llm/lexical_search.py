"""Ranked lexical search over an index stratified by document length.

A term's share of a score depends on a document only through the term's count
(``tf``) and the document's length normaliser ``m``. So documents with the same
``m`` form a stratum, and its postings are grouped by term and ``tf``: a share is
computed once per group, whatever the number of documents in it. The largest
``tf`` of every term bounds the scores of a stratum. An item visits strata from
the highest bound down and stops where no document can reach its best ones.

Every task indexes the documents it reads, so neither frequent terms nor common
lengths meet in one place, and returns no more than the best documents per item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.storage import stored
from shopflow.sources.tables import read_table

#: Terms are runs of ASCII letters, ASCII digits and characters beyond ASCII. In UTF-8
#: bytes, A-Z become a-z, and what parts terms becomes a space.
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())
#: Postings that a task holds before it writes their strata.
SEGMENT = 4_000_000
#: Bytes of item texts that are searched for in one pass.
ITEM_BYTES = 8_000_000

INDEX = "m long, docs array<long>, terms array<int>, tfs array<int>, sizes array<int>, places array<int>"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return (text or b"").translate(_PLAIN).split()


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with terms, and all their terms, by batch."""
    for batch in batches:
        lengths = [len(terms_of(text.as_py())) for text in batch.column("text")]
        yield pa.RecordBatch.from_pydict({"documents": [len(lengths) - lengths.count(0)], "terms": [sum(lengths)]})


def _strata(docs: list[int], ms: list[int], held: list[int], terms: list[int], tfs: list[int]) -> pa.RecordBatch:
    """One row per ``m``: its documents, and their places in it by term and ``tf``."""
    m_of = np.array(ms, dtype=np.int64)
    by_m = np.argsort(m_of, kind="stable")
    m_values, first, count = np.unique(m_of[by_m], return_index=True, return_counts=True)
    place = np.empty(len(docs), dtype=np.int32)
    place[by_m] = np.arange(len(docs)) - np.repeat(first, count)
    doc = np.repeat(np.arange(len(docs)), held)
    term, tf = np.array(terms, dtype=np.int32), np.array(tfs, dtype=np.int32)
    order = np.lexsort((tf, term, m_of[doc]))
    doc, term, tf = doc[order], term[order], tf[order]
    bounds = np.searchsorted(m_of[doc], m_values, side="left").tolist() + [len(doc)]
    ids, columns = np.array(docs, dtype=np.int64)[by_m], [[], [], [], [], []]
    for k, (start, end) in enumerate(zip(bounds, bounds[1:])):
        t, f = term[start:end], tf[start:end]
        runs = np.flatnonzero(np.concatenate([[True], (t[1:] != t[:-1]) | (f[1:] != f[:-1])]))
        sizes = np.diff(np.append(runs, end - start)).astype(np.int32)
        for column, part in zip(columns, (ids[first[k] : first[k] + count[k]], t[runs], f[runs], sizes, place[doc[start:end]])):
            column.append(part)
    types = [pa.int64(), *[pa.int32()] * 4]
    lists = [pa.array(column, pa.list_(kind)) for column, kind in zip(columns, types)]
    return pa.RecordBatch.from_arrays([pa.array(m_values), *lists], ["m", "docs", "terms", "tfs", "sizes", "places"])


def length_strata(documents: DataFrame, vocabulary: dict[bytes, int], n_documents: int, n_terms: int) -> DataFrame:
    """The index of ``documents`` (``id``, ``text`` as bytes) for the terms of ``vocabulary``."""
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value
        columns: tuple[list[int], ...] = ([], [], [], [], [])
        docs, ms, held, terms, tfs = columns
        for batch in batches:
            for doc, text in zip(batch.column("id"), batch.column("text")):
                words = terms_of(text.as_py())
                found = Counter(filter(numbers.__contains__, words))
                if found:
                    docs.append(doc.as_py())
                    ms.append(100 - 25 + 25 * len(words) * n_documents // n_terms)
                    held.append(len(found))
                    terms.extend(map(numbers.__getitem__, found))
                    tfs.extend(found.values())
                if len(terms) >= SEGMENT:
                    yield _strata(*columns)
                    for column in columns:
                        column.clear()
        if docs:
            yield _strata(*columns)

    return documents.mapInArrow(build, INDEX)


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every span, one span after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class _Stratum:
    """Documents of one length normaliser, with the impact of every term and ``tf``."""

    def __init__(self, m: int, docs, terms, tfs, sizes, places):
        self.docs, self.sizes, self.places = docs, sizes.astype(np.int64), places
        self.starts = np.cumsum(self.sizes) - self.sizes
        tf = tfs.astype(np.int64)
        self.impacts = 1_000_000_000 * tf // (1000 * tf + 12 * m)
        self.first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
        self.terms = terms[self.first]
        self.runs = np.diff(np.append(self.first, len(terms)))
        self.highest = self.impacts[self.first + self.runs - 1]

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the given terms stand, and which of them the stratum holds."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return at, self.terms[at] == terms

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        at, held = self.find(terms)
        at, weights = at[held], weights[held]
        runs = _spans(self.first[at], self.runs[at])
        shares = np.repeat(weights, self.runs[at]) * self.impacts[runs]
        total = np.zeros(len(self.docs), dtype=np.int64)
        np.add.at(total, self.places[_spans(self.starts[runs], self.sizes[runs])], np.repeat(shares, self.sizes[runs]))
        return total


def _best_in_strata(index: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], k: int) -> DataFrame:
    """Up to ``k`` documents per task and item (terms and their weights)."""
    asked = index.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = asked.value
        item_of = np.repeat(np.arange(len(items)), [len(terms) for terms, _ in items])
        all_terms, all_weights = (np.concatenate(part) for part in zip(*items))
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        for batch in batches:
            strata = [_Stratum(m.as_py(), *(part.values.to_numpy() for part in parts)) for m, *parts in zip(*batch.columns)]
            bounds = np.zeros((len(items), len(strata)), dtype=np.int64)
            for s, stratum in enumerate(strata):
                at, held = stratum.find(all_terms)
                np.add.at(bounds[:, s], item_of[held], all_weights[held] * stratum.highest[at[held]])
            for i, (terms, weights) in enumerate(items):
                docs, scores = best[i]
                for s in np.argsort(-bounds[i], kind="stable"):
                    least = max(1, scores[-1]) if len(scores) == k else 1
                    if bounds[i, s] < least:
                        break
                    found = strata[s].scores(terms, weights)
                    good = np.flatnonzero(found >= least)
                    if len(good):
                        docs, scores = np.append(docs, strata[s].docs[good]), np.append(scores, found[good])
                        order = np.lexsort((docs, -scores))[:k]
                        docs, scores = docs[order], scores[order]
                best[i] = docs, scores
        numbers = np.repeat(np.arange(len(items)), [len(docs) for docs, _ in best])
        yield pa.RecordBatch.from_arrays([pa.array(numbers), *(pa.array(np.concatenate(part)) for part in zip(*best))],
                                         ["item", "doc_id", "score"])

    return index.mapInArrow(search, "item long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of every item: item id, ``rank`` from 1, ``doc_id``, ``score``.

    A term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, where ``N`` documents have
    terms and ``df`` hold this one. A document's score sums, over the item's terms with
    repeats, weight times ``10^9 tf div (1000 tf + 12 m)``; ``m`` is 75 plus 25 times its
    length over the mean length, rounded down. Equal scores rank by id.

    Null and empty texts have no terms: such documents are not found and such
    items find nothing. Documents without an id are left out. Rows that repeat a
    document are ranked one by one; rows that repeat an item's id and text count
    once. Items are searched for in blocks of bounded size, each against all documents.
    """
    texts = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                              F.col(text_col).cast("binary").alias("text"))
    lengths = texts.select("text").mapInArrow(_lengths, "documents long, terms long")
    n_documents, n_terms = lengths.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in lengths.columns)).first()
    asked = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("binary").alias("text")).distinct()
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    spark, item_type = documents.sparkSession, asked.schema["item_id"].dataType.simpleString()

    def block(number: int) -> DataFrame:
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        repeats = [Counter(terms_of(row.text)) for row in rows]
        vocabulary = {term: n for n, term in enumerate(sorted(set().union(*repeats)))}
        index = stored(length_strata(texts, vocabulary, n_documents, n_terms), "length-strata")
        weights = np.zeros(len(vocabulary), dtype=np.int64)
        holders = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("run")).groupBy("run.terms").agg(F.sum("run.sizes"))
        for term, df in holders.collect():
            weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
        queries = []
        for counts in repeats:
            numbers = np.array([vocabulary[term] for term in counts], dtype=np.int32)
            queries.append((numbers, weights[numbers] * np.array(list(counts.values()), dtype=np.int64)))
        names = spark.createDataFrame([(n, row.item_id) for n, row in enumerate(rows)], f"item long, item_id {item_type}")
        # Without items there is nothing to search for.
        found = _best_in_strata(index if queries else index.limit(0), queries, k)
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return ranked.join(F.broadcast(names), "item").select(F.col("item_id").alias(item_col), "rank", "doc_id", "score")

    return reduce(DataFrame.unionAll, map(block, range(blocks)))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The stored documents that come closest to each benchmark item."""
    return ranked_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
