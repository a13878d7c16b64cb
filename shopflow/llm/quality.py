"""Document quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents. Every path from a root is a rule,
a conjunction of thresholds on statistics such as the share of upper-case
letters. A lasso logistic regression weighs the rules and drops most of them
(Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008). The ones
left are compiled into one column expression, so scoring a collection is a
single pass without a model on the workers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.folds import known_labels, remainder
from shopflow.llm.storage import stored
from shopflow.sources.tables import read_table

#: One threshold of a rule: statistic, whether above it, and the threshold.
Condition = tuple[str, bool, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name; all are 0 for a null or empty text."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), r"\n"), lambda x: x != "")

    def per(count: Column, total: Column) -> Column:
        return F.coalesce(F.try_divide(count.cast("double"), total), F.lit(0.0))

    def share(kind: str) -> Column:
        return per(F.regexp_count(text, F.lit(kind)), F.length(text))

    return {
        "words": F.log1p(F.size(words).cast("double")),
        "word_length": per(F.length(text), F.size(words)),
        # Vocabulary grows slower than a text, so their logarithms are compared.
        "distinct_words": per(F.log1p(F.size(F.array_distinct(words)).cast("double")), F.log1p(F.size(words).cast("double"))),
        "distinct_lines": per(F.size(F.array_distinct(lines)), F.size(lines)),
        "upper_case": share(r"\p{Lu}"),
        "digits": share(r"\p{Nd}"),
        "sentence_marks": share(r"[.,;:?]"),
        "other_marks": share(r"[^\p{L}\p{M}\p{N}\s.,;:?'\"()-]"),
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """An intercept and weighted rules; a score is their logistic sum."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self, statistics: dict[str, Column]) -> Column:
        total = reduce(lambda a, b: a + b, (F.when(holds(rule, statistics), weight).otherwise(0.0)
                                            for weight, rule in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...], statistics: dict[str, Column]) -> Column:
    """Whether all conditions of a rule are met."""
    return reduce(lambda a, b: a & b, (statistics[name] > at if above else statistics[name] <= at for name, above, at in rule))


def _paths(node, names: list[str], rule: tuple[Condition, ...] = ()) -> set[tuple[Condition, ...]]:
    """The conjunctions that lead to each node of a fitted tree, its root excluded."""
    found = {rule} if rule else set()
    if node.subtreeDepth():
        split = node.split()
        name, at = names[split.featureIndex()], split.threshold()
        found |= _paths(node.leftChild(), names, (*rule, (name, False, at)))
        found |= _paths(node.rightChild(), names, (*rule, (name, True, at)))
    return found


def fit_rules(statistics: DataFrame, names: list[str], label_col: str, trees: int = 12, depth: int = 3,
              lasso: float = 0.002) -> RuleEnsemble:
    """Rules and weights from rows of statistics with labels 0 and 1.

    ``lasso`` is the L1 penalty: the larger, the fewer rules are left. With one
    label value, no rows or no telling threshold the ensemble has no rules and
    scores everything alike: about the share of label 1, or 0.5 without labels.
    """
    known = statistics.where(F.col(label_col).isin(0, 1)).select(*names, F.col(label_col).cast("double").alias("label"))
    rows, ones = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, rows):
        return RuleEnsemble(20.0 if rows and ones else -20.0 if rows else 0.0, ())
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(known)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, minInstancesPerNode=3,
                                    featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted(set().union(*(_paths(tree._java_obj.rootNode(), names) for tree in forest.trees)))
    if not rules:  # no threshold tells the labels apart
        return RuleEnsemble(log(ones / (rows - ones)), ())
    columns = {name: F.col(name) for name in names}
    met = known.select("label", *(holds(rule, columns).cast("double").alias(f"rule_{k}") for k, rule in enumerate(rules)))
    vectors = VectorAssembler(inputCols=met.columns[1:], outputCol="features").transform(met).select("label", "features")
    fitted = LogisticRegression(regParam=lasso, elasticNetParam=1.0, maxIter=60, standardization=False).fit(vectors)
    weights = [float(w) for w in fitted.coefficients]
    return RuleEnsemble(float(fitted.intercept), tuple((w, rule) for w, rule in zip(weights, rules) if w))


def quality_scores(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """Per row its id and a ``score`` from 0 to 1, higher where label 1 is likelier.

    ``labels`` (id and a label of 0, 1 or null) names the documents to learn
    from; a score depends on the text alone. Null and empty texts are scored by
    their statistics, which are all 0. Every row is kept, repeated ones too, and
    other columns are not read.
    """
    text = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = list(text_statistics(F.col("text")))
    measured = stored(text.select("id", *(c.alias(n) for n, c in text_statistics(F.col("text")).items())), "statistics")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    model = fit_rules(stored(measured.join(known, "id"), "labelled-statistics"), names, "label")
    return measured.select(F.col("id").alias(id_col), model.score({n: F.col(n) for n in names}).alias("score"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of all stored documents, learned from two thirds of the labelled ones."""
    scored = quality_scores(read_table(spark, tables, "documents"), known_labels(spark, tables))
    return scored.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
