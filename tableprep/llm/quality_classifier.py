"""A text quality classifier made of sparse rules over text statistics.

Shallow trees are grown on labelled documents, each path from a root becomes a
rule (a conjunction of conditions), and a logistic regression with an L1
penalty gives most rules no weight.  The rest are compiled into one column
expression, so scoring needs no Python.

Training reads all labelled rows it is given.  With labels of one kind only,
or none, the score is the smoothed share of good labels for every text.  A
null text counts as empty and is scored like any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.expressions import let
from tableprep.llm.quality_rules import text_statistics
from tableprep.llm.storage import stored, table
from tableprep.llm.trees import paths, tree_of

TREES = 12
DEPTH = 3
PENALTY = 0.002
THRESHOLD = 0.3

#: Statistic: its value from the columns of ``text_statistics``.
STATISTICS = {
    "words": lambda s: F.ln(s["n_words"] + 1.0),
    "word_length": lambda s: s["word_chars"] / (s["n_words"] + 1),
    "symbols": lambda s: s["n_symbols"] / (s["word_chars"] + 1),
    "capitals": lambda s: s["n_capitals"] / (s["word_chars"] + 1),
    "repeated_lines": lambda s: s["n_dup_lines"] / (s["n_lines"] + 1),
    "repeated_words": lambda s: s["n_repeat_words"] / (s["n_words"] + 1),
    "words_in_a_line": lambda s: F.ln(s["n_words"] / (s["n_lines"] + 1) + 1),
}

Rule = tuple[tuple[int, str, float], ...]


@dataclass(frozen=True)
class RuleModel:
    """Weights of rules over ``STATISTICS``, by position."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...]

    def score(self, statistics: Column) -> Column:
        """The probability of a good text, from an array of its statistics."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(holds(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, statistics: Column) -> Column:
    every = F.lit(True)
    for feature, sign, threshold in rule:
        every = every & (statistics[feature] <= threshold if sign == "<=" else statistics[feature] > threshold)
    return every


def statistics(text: Column) -> Column:
    """The values of ``STATISTICS`` for a text, as an array."""
    return let(text_statistics(text), lambda s: F.array(*[value(s).cast("double") for value in STATISTICS.values()]))


def fit(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> RuleModel:
    """Fit on ``statistics`` (array) and ``label`` (0 or 1)."""
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return RuleModel(math.log((good + 1) / (bad + 1)), ())
    data = labelled.select(F.col("label").cast("double").alias("label"), "statistics", array_to_vector("statistics").alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.6", seed=7).fit(data)
    rules = sorted({rule for tree in forest.trees for rule in paths(tree_of(tree))})
    if not rules:
        return RuleModel(math.log(good / bad), ())
    marks = F.array(*[holds(rule, F.col("statistics")).cast("double") for rule in rules])
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60)
    fitted = lasso.fit(data.select("label", array_to_vector(marks).alias("features")))
    weights = zip(fitted.coefficients.toArray().tolist(), rules)
    return RuleModel(fitted.intercept, tuple((weight, rule) for weight, rule in weights if weight))


def with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that have a quality label, with it as ``label``; the lowest of repeated labels counts."""
    labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("label"))
    return documents.drop("label").join(labels, "doc_id")


def document_scores(spark: SparkSession, tables: str, threshold: float = THRESHOLD) -> DataFrame:
    """Score each document; labels of the documents that ``held_out`` marks are not used."""
    documents = table(spark, tables, "documents").select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        statistics(F.col("text")).alias("statistics"),
    )
    documents = stored(documents, "quality-statistics")
    labelled = with_labels(documents.filter(~F.col("held_out")), table(spark, tables, "labels"))
    score = fit(labelled.select("statistics", "label")).score(F.col("statistics"))
    scored = documents.select("doc_id", "held_out", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
