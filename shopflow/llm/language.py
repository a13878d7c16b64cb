"""Language identification: known words first, then ever shorter letter groups.

A word that was seen in training is scored by its log frequency in each
language. An unseen one is covered by the longest known groups of letters, from
``LONGEST`` letters down to one, so new words and names still count. Log
frequencies are counted over all training documents.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.folds import remainder
from shopflow.llm.storage import stored
from shopflow.sources.tables import read_table

LONGEST = 4
#: Letter groups and words rarer than this in every language are left out of the model,
#: which bounds it to 10,000 groups of each length and 50,000 words per language.
#: One that is common enough in a single language keeps its share in all of them.
MIN_SHARE, MIN_WORD_SHARE = 1e-4, 2e-5
#: Word scores that one worker remembers before it starts afresh.
REMEMBERED = 500_000

_words = regex.compile(r"\p{L}[\p{L}\p{M}]*").findall


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their number per language, summed within each batch."""
    for batch in batches:
        counts: dict[str, Counter[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            counts.setdefault(lang, Counter()).update(_words(text.lower()))
        rows = [(lang, word, n) for lang, found in counts.items() for word, n in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()),
                                                                        (pa.string(), pa.string(), pa.int64()))],
                                         ["lang", "part", "n"])


def letter_groups(word: str) -> Iterator[str]:
    """Groups of 1 to ``LONGEST`` letters; longer ones see where the word begins and ends."""
    marked = f"<{word}>"
    for size in range(1, LONGEST + 1):
        source = word if size == 1 else marked
        for at in range(len(source) - size + 1):
            yield source[at : at + size]


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[tuple[str, str]] = Counter()
        for lang, word, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "part", "n"))):
            for group in letter_groups(word):
                counts[lang, group] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()),
             pa.array(list(counts.values()), pa.int64())], ["lang", "part", "n"])


def language_frequencies(texts: DataFrame) -> pd.DataFrame:
    """The model: ``kind`` (0 for words, else letters of the group), ``part``, ``lang``, ``share``.

    ``texts`` has ``lang`` and ``text``, neither null. Counts cover all of it;
    only entries that are common enough in some language reach the driver.
    """
    schema = "lang string, part string, n long"
    words = stored(texts.select("lang", "text").mapInArrow(_count_words, schema)
                   .groupBy("lang", "part").agg(F.sum("n").alias("n")), "words")
    groups = words.mapInArrow(_count_groups, schema).groupBy("lang", "part").agg(F.sum("n").alias("n"))
    counts = stored(words.select(F.lit(0).alias("kind"), "*").union(groups.select(F.length("part").alias("kind"), "*")),
                    "parts")
    totals = counts.groupBy("kind", "lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), ["kind", "lang"]).select("kind", "part", "lang", (F.col("n") / F.col("total")).alias("share"))
    least = F.when(F.col("kind") == 0, MIN_WORD_SHARE).otherwise(MIN_SHARE)
    common = shares.where(F.col("share") >= least).select("kind", "part").distinct()
    return shares.join(common, ["kind", "part"]).toPandas()


class WordFirstBackoff:
    """Scores texts by the frequencies of :func:`language_frequencies`."""

    def __init__(self, frequencies: pd.DataFrame):
        self.languages = sorted(frequencies["lang"].unique())
        column = {lang: k for k, lang in enumerate(self.languages)}
        logs: dict[tuple[bool, str], list[float]] = {}
        for kind, part, lang, share in frequencies[["kind", "part", "lang", "share"]].itertuples(index=False):
            row = logs.setdefault((kind == 0, part), [log((MIN_SHARE if kind else MIN_WORD_SHARE) / 10)] * len(column))
            row[column[lang]] = max(row[column[lang]], log(share))
        self.logs = logs
        self.places: dict[str, int] = {}
        self.scores = array("d")

    def word(self, word: str) -> list[float]:
        """Log score of one word in each language."""
        known = self.logs.get((True, word))
        if known is not None:
            return known
        marked, at, found = f"<{word}>", 0, []
        while at < len(marked):
            for size in range(min(LONGEST, len(marked) - at), 0, -1):
                group = self.logs.get((False, marked[at : at + size]))
                if group is not None:
                    found.append(group)
                    break
            at += size
        return [sum(x) / len(found) for x in zip(*found)] if found else [0.0] * len(self.languages)

    def total(self, words: list[str]) -> np.ndarray:
        """Summed log scores of words. Those of each distinct word are kept for later texts."""
        if len(self.places) >= REMEMBERED:
            self.places, self.scores = {}, array("d")
        for word in set(words).difference(self.places):
            self.places[word] = len(self.places)
            self.scores.extend(self.word(word))
        known = np.frombuffer(self.scores).reshape(-1, len(self.languages))
        return known.take(list(map(self.places.__getitem__, words)), axis=0).sum(axis=0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the probability; ``und`` and 0 without letters."""
        words = _words((text or "").lower())
        if not words or not self.languages:
            return "und", 0.0
        total = self.total(words)
        likely = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(likely[best] / likely.sum())


def identify_languages(documents: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Per row its id, ``lang_pred`` and ``score``, learned from ``known`` texts with a language.

    Rows of ``known`` without text or language teach nothing. A text that is null
    or has no letter is ``und`` with score 0, as is every text when nothing was
    learned. Of languages that score the same, the first by name is taken. Only
    the text decides; other columns are not read.
    """
    taught = known.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    model = documents.sparkSession.sparkContext.broadcast(WordFirstBackoff(language_frequencies(taught)))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()),
                                           pa.array([x for _, x in found], pa.float64())], ["lang_pred", "score"])

    guessed = documents.select(F.col(id_col), predict(F.col(text_col)).alias("guess"))
    return guessed.select(id_col, "guess.lang_pred", "guess.score")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of all stored documents, learned from four fifths of them."""
    documents = read_table(spark, tables, "documents")
    held_out = remainder("doc_id", 5) == 0
    found = identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
