"""A document pipeline: keep good texts, drop near duplicates, redact, mix and tokenise.

Each stage takes the documents that the one before has kept, with the folder of
stored tables for what else it needs, and returns documents with the same
columns; the last returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm import byte_bpe, mixing, near_duplicates, personal_data, quality_classifier
from tableprep.llm.storage import stored, table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    statistics = quality_classifier.statistics(F.col("text")).alias("statistics")
    labelled = quality_classifier.with_labels(docs.select("doc_id", "text"), table(spark, tables, "labels"))
    model = quality_classifier.fit(stored(labelled.select("label", statistics), "labelled-statistics"))
    scored = docs.select(*COLUMNS, statistics)
    return scored.filter(model.score(F.col("statistics")) >= quality_classifier.THRESHOLD).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs).select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    text = personal_data.redacted(F.col("text"), personal_data.train(docs.select("text")))
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take documents, some twice, so that sources reach their target weights; varied texts are preferred."""
    sized = docs.select(*COLUMNS, mixing.measured(F.col("text")).alias("measured")).select(*COLUMNS, "measured.*")
    mix = mixing.mixed(sized, mixing.source_targets(mixing.source_sizes(sized)), F.col("doc_id"), F.col("variety"))
    taken = mix.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the texts."""
    vocabulary = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encoded(docs, vocabulary)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
