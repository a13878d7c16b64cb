"""Mixing domains to target weights with soft membership.

A document may belong to several domains: a classifier fitted on a labelled table
gives its probability for each. Projected gradient descent then finds a rate for
every document (how often it is taken) such that the expected tokens of each
domain meet their target.

Each step is one aggregation to a number per domain. A document's rate follows
from its own probabilities and the steps so far, so rates are never written or
gathered while they are fitted.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import stored
from shopflow.sources.tables import read_table

BUCKETS = 4096
WHITE_SPACE = r"[\s\p{Z}]+"


def _word_shares(texts: DataFrame) -> DataFrame:
    """Adds ``words``, in lower case, and ``features``, the share of each word hash among them."""
    words = texts.withColumn("words", F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), WHITE_SPACE), ""))
    counted = HashingTF(numFeatures=BUCKETS, inputCol="words", outputCol="counts").transform(words)
    return Normalizer(p=1.0, inputCol="counts", outputCol="features").transform(counted).drop("counts")


def domain_posteriors(texts: DataFrame, labelled: DataFrame, examples: int = 10_000) -> tuple[DataFrame, list[str]]:
    """``texts`` with ``words`` and ``posterior``, one probability per domain, and the domains' names.

    ``labelled`` has ``text`` and ``domain``, and may have an ``id``. Of each domain
    about ``examples`` rows at most are fitted, chosen by a hash of the id, or of the
    row's place where there is none. Rare domains are thus learned whole, and the
    probabilities are then set right for the domains' true shares. The number of
    domains must be small, since every text gets a probability for each.
    """
    known = labelled.where("domain is not null and text is not null")
    sizes = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    domains = sorted(sizes)
    if len(domains) < 2:
        return _word_shares(texts).drop("features").withColumn("posterior", F.array(*[F.lit(1.0) for _ in domains]).cast("array<double>")), domains
    label = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    chance = F.xxhash64(F.monotonically_increasing_id())
    if "id" in labelled.columns:
        chance = F.when(F.col("id").isNotNull(), F.xxhash64("id")).otherwise(chance)
    shares = F.array(*(F.lit(min(1.0, examples / sizes[d])) for d in domains))
    drawn = known.select("text", label.cast("int").alias("label"), (F.pmod(chance, F.lit(1_000_003)) / 1_000_003).alias("chance"))
    sample = _word_shares(drawn.where(F.col("chance") < shares[F.col("label")]))
    sample = stored(sample.select(F.col("label").cast("double").alias("label"), "features"), "domain-sample")
    fitted = {int(r["label"]): r["count"] for r in sample.groupBy("label").count().collect()}
    model = LogisticRegression(family="multinomial", regParam=1e-5, maxIter=30).fit(sample)
    model.setPredictionCol("").setRawPredictionCol("")
    # Each step is named once and outside any lambda, so that a text is hashed once and not per domain.
    guessed = model.transform(_word_shares(texts)).withColumn("even", vector_to_array("probability"))
    weighed = guessed.withColumn("weighed", F.array(*(
        F.col("even")[k] * (sizes[d] / fitted[k]) if k in fitted else F.lit(0.0) for k, d in enumerate(domains))))
    summed = weighed.withColumn("whole", reduce(lambda a, b: a + b, (F.col("weighed")[k] for k in range(len(domains)))))
    posterior = F.transform("weighed", lambda x: x / F.col("whole"))
    return summed.withColumn("posterior", posterior).drop("features", "probability", "even", "weighed", "whole"), domains


def _rate(steps: list[np.ndarray], least: float) -> Column:
    """A document's rate after projected steps, from its ``posterior``."""
    def moved(rate: Column, step: np.ndarray) -> Column:
        along = reduce(lambda a, b: a + b, (F.col("posterior")[k] * float(x) for k, x in enumerate(step)))
        return F.greatest(F.lit(least), rate - along)

    return reduce(moved, steps, F.lit(max(1.0, least)))


def fit_rates(documents: DataFrame, targets: np.ndarray, least: float = 0.0, steps: int = 25,
              tolerance: float = 1e-3) -> tuple[Column, np.ndarray]:
    """The rate of each document and the expected tokens that the domains then get.

    ``documents`` has ``tokens`` and ``posterior``. Minimises the squared distance
    of the domains' expected tokens from ``targets`` over rates of at least
    ``least``. Distances are weighed by the inverse of the domains' overlap, which
    makes a step of size one safe and a few steps enough. Stops when every domain is
    within ``tolerance`` of its own target, or of the total if its target is 0, or
    after ``steps``.
    """
    count = len(targets)
    at = range(count)
    weighed = [F.sum(F.col("tokens") * F.col("posterior")[a] * F.col("posterior")[b]) for a in at for b in at]
    overlap = np.array([x or 0.0 for x in documents.agg(*weighed).first()]).reshape(count, count)
    inverse = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True)
    allowed = tolerance * np.where(targets > 0, targets, max(targets.sum(), 1.0))
    taken: list[np.ndarray] = []
    while True:
        rate = _rate(taken, least)
        sums = documents.agg(*(F.sum(F.col("tokens") * rate * F.col("posterior")[k]) for k in at)).first()
        reached = np.array([x or 0.0 for x in sums])
        if len(taken) == steps or (np.abs(reached - targets) <= allowed).all():
            return rate, reached
        taken.append(inverse @ (reached - targets))


def mix_to_targets(documents: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None,
                   smoothing: float = 0.7, least: float = 1.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``tokens``, ``domains`` (probability by name), ``rate`` and ``copies``.

    ``labelled`` (``text``, ``domain`` and, if known, ``id``) teaches the domains. ``weights`` are the
    wanted shares of tokens; by default each domain's own share to the power
    ``smoothing``, which lifts rare domains. The total is the smallest one at which
    no domain must lose tokens, times ``least``, the least rate of any document: at
    1 every document stays and rare domains repeat, at 0 documents may go.

    Tokens are words between white space. ``copies`` is the rate as a whole number,
    rounded up or down by a hash of id and text, so that totals hold on average.
    Null and empty texts have no tokens and get the rate of their probabilities.
    Without labelled domains every rate is 1. Rows that repeat an id get equal
    answers if their texts are equal. Other columns are not read.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    guessed, domains = domain_posteriors(texts, labelled)
    tokens = F.size("words").cast("double")
    known = stored(guessed.select("id", F.xxhash64("id", "text").alias("chance"), tokens.alias("tokens"), "posterior"), "memberships")
    rate: Column = F.lit(1.0)
    if domains:
        sums = known.agg(*(F.sum(F.col("tokens") * F.col("posterior")[k]) for k in range(len(domains)))).first()
        held = np.array([x or 0.0 for x in sums])
        wanted = np.array([weights.get(d, 0.0) for d in domains]) if weights else held**smoothing
        if held.sum() and wanted.sum():
            wanted = wanted / wanted.sum()
            total = (held[wanted > 0] / wanted[wanted > 0]).max() if least else held.sum()
            rate, _ = fit_rates(known, wanted * total * (least or 1.0), least)
    rated = known.withColumn("rate", rate)
    part = F.pmod(F.col("chance"), F.lit(1_000_003)) / 1_000_003
    copies = F.floor("rate") + F.when(part < F.col("rate") - F.floor("rate"), 1).otherwise(0)
    names = F.array(*map(F.lit, domains)).cast("array<string>")
    return rated.select(F.col("id").alias(id_col), F.col("tokens").cast("long").alias("tokens"),
                        F.map_from_arrays(names, "posterior").alias("domains"), "rate", copies.cast("int").alias("copies"))


def document_mixing_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Rates that lift the rarer languages among all stored documents."""
    documents = read_table(spark, tables, "documents")
    return mix_to_targets(documents, documents.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("domain")))
