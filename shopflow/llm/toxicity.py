"""Toxicity by non-negative positive-unlabelled learning.

Confirmed toxic documents are rare and most others were never looked at, so the
classifier learns from confirmed examples and unlabelled text alone. The share of
toxic documents (the class prior) corrects the risk of calling unlabelled text
harmless, and that risk is kept from going below zero (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

A document's features are the words and word beginnings found anywhere in it, so
one insult counts the same in a short and in a very long text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.folds import known_labels, remainder
from shopflow.llm.storage import small_side, stored
from shopflow.sources.tables import read_table

#: Lengths of the word beginnings that count as features, for inflected languages.
BEGINNINGS = (4, 5, 6)
#: Words that one worker remembers before it starts afresh.
REMEMBERED = 500_000

_words = re.compile(r"[^\W\d_]+").findall


def word_features(word: str) -> list[str]:
    """A lower-case word and its beginnings, which end in ``*``."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)]


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [list({f for word in set(_words((text or "").lower())) for f in word_features(word)})
                 for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("confirmed"), pa.array(found, pa.list_(pa.string()))],
                                         ["confirmed", "features"])


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 800,
                     rate: float = 0.2, penalty: float = 1e-5) -> np.ndarray:
    """Weights of a logistic classifier, the intercept last.

    Minimises ``prior * loss(positive, +) + max(0, loss(unlabelled, -) - prior * loss(positive, -))``
    over rows of 0/1 features with Adam. Where the second part falls below zero
    the classifier fits noise in the unlabelled rows, and a step takes that back.
    Features are signs of toxicity, so their weights stay at zero or above.
    """
    p, u = (np.hstack([x, np.ones((len(x), 1), x.dtype)]) for x in (positive, unlabelled))
    weights = np.zeros(p.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        on_p, on_u = p @ weights, u @ weights
        toxic_p, toxic_u = 1 / (1 + np.exp(-on_p)), 1 / (1 + np.exp(-on_u))
        missed = -(1 - toxic_p) @ p / len(p)
        harmless_risk = np.logaddexp(0, on_u).mean() - prior * np.logaddexp(0, on_p).mean()
        harmless = toxic_u @ u / len(u) - prior * (toxic_p @ p) / len(p)
        slope = (prior * missed + harmless if harmless_risk >= 0 else -harmless) + penalty * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


class ToxicWords:
    """A fitted classifier: weights by feature and the intercept."""

    def __init__(self, weights: dict[str, float], intercept: float):
        self.weights, self.intercept = weights, intercept
        self.remembered: dict[str, tuple[str, ...]] = {}

    def score(self, text: str | None) -> float:
        present: set[str] = set()
        for word in set(_words((text or "").lower())):
            known = self.remembered.get(word)
            if known is None:
                if len(self.remembered) >= REMEMBERED:
                    self.remembered.clear()
                known = self.remembered[word] = tuple(f for f in word_features(word) if f in self.weights)
            present.update(known)
        return float(1 / (1 + np.exp(-np.clip(self.intercept + sum(self.weights[f] for f in sorted(present)), -500, 500))))


def _at_most(rows: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of their id."""
    share = min(1.0, limit / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(2**62)) < int(share * 2**62))


def fit_toxicity(documents: DataFrame, labels: DataFrame, prior: float | None = None, examples: int = 5_000,
                 vocabulary: int = 600, evidence: float = 15.0) -> ToxicWords:
    """A classifier from ``documents`` (``id``, ``text``) and ``labels`` (``id``, ``label``).

    It is fitted on samples of about ``examples`` confirmed and twice as many
    unlabelled documents at most, and keeps the ``vocabulary`` features that tell
    them apart best. ``evidence`` is the log likelihood ratio that a feature needs,
    so that rare words do not get in by chance. ``prior`` defaults to the share of
    label 1 among the labels. Without confirmed examples every text scores 0.
    """
    known = labels.where(F.col("label").isin(0, 1))
    toxic = known.where("label = 1").select("id")
    if prior is None:
        prior = known.agg(F.avg(F.col("label").cast("double"))).first()[0] or 0.0
    prior = min(max(prior, 0.001), 0.999)
    # The few chosen ids go to the texts, which stay where they are.
    chosen = small_side(stored(_at_most(toxic, examples), "toxic-examples"))
    confirmed = documents.join(chosen, "id", "left_semi").select("text", F.lit(True).alias("confirmed"))
    unlabelled = _at_most(documents, 2 * examples).select("text", F.lit(False).alias("confirmed"))
    sample = stored(confirmed.union(unlabelled).mapInArrow(_document_features, "confirmed boolean, features array<string>"),
                    "toxicity-sample")
    sizes = {r["confirmed"]: r["count"] for r in sample.groupBy("confirmed").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return ToxicWords({}, -np.inf)
    counts = sample.select("confirmed", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if("confirmed").alias("toxic"), F.count_if(~F.col("confirmed")).alias("other"))
    in_toxic, in_other = (F.col("toxic") + 0.5) / (sizes[True] + 1), (F.col("other") + 0.5) / (sizes[False] + 1)
    ratio = F.log(in_toxic / in_other)
    # Where such a feature stands, toxicity must be likelier than not.
    telling = (counts.where((F.col("toxic") * ratio >= evidence) & (ratio > float(np.log(0.5 / prior))))
               .orderBy((in_toxic * ratio).desc(), "feature").limit(vocabulary))
    names = [r["feature"] for r in telling.select("feature").collect()]
    column = {name: k for k, name in enumerate(names)}
    rows = sample.select("confirmed", F.array_intersect("features", F.array(*map(F.lit, names)) if names
                                                        else F.array().cast("array<string>")).alias("features")).toPandas()
    matrix = np.zeros((len(rows), len(names)), dtype=np.float32)
    for k, features in enumerate(rows["features"]):
        matrix[k, [column[f] for f in features]] = 1
    is_toxic = rows["confirmed"].to_numpy(dtype=bool)
    weights = fit_non_negative(matrix[is_toxic], matrix[~is_toxic], prior)
    return ToxicWords(dict(zip(names, weights[:-1].tolist())), float(weights[-1]))


def toxicity_scores(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", unlabelled: DataFrame | None = None) -> DataFrame:
    """Per row its id and a ``score`` from 0 to 1, higher where it is likelier toxic.

    ``labels`` names confirmed examples (label 1); ``unlabelled`` is the text to
    set them against, by default ``documents``. A score depends on the whole
    text alone; null and empty texts are scored by the intercept. Every row is
    kept, repeated ones too, and other columns are not read.
    """
    def texts(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    fitted = fit_toxicity(texts(documents if unlabelled is None else unlabelled), known)
    model = documents.sparkSession.sparkContext.broadcast(fitted)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.value.score(t.as_py()) for t in texts], pa.float64())

    return documents.select(F.col(id_col), score(F.col(text_col)).alias("score"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all stored documents, learned outside the fold that is held out."""
    documents = read_table(spark, tables, "documents")
    held_out = remainder("doc_id", 3) == 1
    scored = toxicity_scores(documents, known_labels(spark, tables), unlabelled=documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
