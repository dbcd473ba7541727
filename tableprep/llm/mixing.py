"""Mixing sources to target weights by Pareto order sampling.

Each source has a target in words.  Its documents are taken whole: first the
copies that are certain (the whole part of target over size), then a sample
for the rest.  The sample ranks documents by random odds divided by inclusion
odds and takes them in that order until the words are reached, so the words
taken miss the target by half a document at most.  Within a source the odds
follow a preference; by default texts that repeat their words less go first
more often.

The random numbers are hashes of the document's key, so reruns agree.  The
ranks of a source are cut into ``RANKS`` equal ranges whose totals are summed
first, so that no task orders a whole source.  Null sources form one source;
documents without words are never short of a target and follow the same ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from tableprep.llm.expressions import hashed, let, unit_hash, words
from tableprep.llm.storage import stored, table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
RANKS = 4096


def measured(text: Column) -> Column:
    """``size``, the number of words, and ``variety``, the share of different ones (1 for a text without words)."""
    return let(
        hashed(words(text)),
        lambda found: F.struct(
            F.size(found).cast("bigint").alias("size"),
            F.when(F.size(found) > 0, F.size(F.array_distinct(found)) / F.size(found)).otherwise(1.0).alias("variety"),
        ),
    )


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row a source.

    Sources in code point order, null last, take the weights in turn.  The
    targets add up to ``share`` of all sizes.  None is above ``most`` times its
    source's size: what is over goes to the others by weight.
    """
    every = W.Window.partitionBy()
    nth = F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int"))
    sizes = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    # With sources in the order in which they reach their limits, one level for each weight serves all after some row.
    order = every.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(W.Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, W.Window.unboundedFollowing))
    sizes = sizes.withColumn("level", (F.sum("source_size").over(every) * share - before) / rest)
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    level = F.max(fits).over(every)
    return sizes.withColumn("target", F.coalesce(F.least("limit", level * F.col("weight")), F.col("limit"))).drop("weight", "limit", "level")


def mixed(documents: DataFrame, targets: DataFrame, key: Column, preference: Column | None = None) -> DataFrame:
    """Set ``source_size``, ``target`` and ``copies`` of documents with ``source`` and ``size``; other columns stay.

    key: what tells documents apart.  preference: a number above 0 that
    multiplies the odds of a document to be among those sampled, such as its
    ``variety``; 1 for all if not given.
    """
    added = ("source_size", "target", "copies")
    rows = documents.select(
        F.struct(*[F.col(f"`{name}`") for name in documents.columns if name not in added]).alias("document"),
        "source",
        "size",
        key.alias("key"),
        (preference if preference is not None else F.lit(1.0)).alias("preference"),
    )
    rows = rows.join(targets.select(F.col("source").alias("of"), "source_size", "target"), F.expr("source <=> of")).drop("of")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("whole", F.floor(each)).withColumn("part", each - F.col("whole"))
    random = unit_hash(F.col("key"), F.lit("mix"))
    odds = F.col("part") / (1 - F.col("part")) * F.col("preference")
    rows = rows.withColumn("rank", F.when(F.col("part") > 0, random / (1 - random) / odds).otherwise(F.lit(float("inf"))))
    share = F.col("rank") / (1 + F.col("rank"))
    rows = rows.withColumn("range", F.when(F.isnan(share), F.lit(RANKS)).otherwise(F.floor(share * RANKS)).cast("int"))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = W.Window.partitionBy("source").orderBy("range").rowsBetween(W.Window.unboundedPreceding, -1)
    ranges = ranges.select(
        F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start")
    )
    within = W.Window.partitionBy("source", "range").orderBy("rank", "key", "size").rowsBetween(W.Window.unboundedPreceding, 0)
    rows = rows.withColumn("upto", F.sum("size").over(within)).join(ranges, F.expr("source <=> of and range = at"))
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    sampled = (F.col("part") > 0) & (F.col("start") + F.col("upto") - F.col("size") / 2 <= wanted)
    copies = (F.col("whole") + F.when(sampled, 1).otherwise(0)).cast("int")
    return rows.select("document.*", "source_size", "target", copies.alias("copies"))


def source_sizes(documents: DataFrame) -> DataFrame:
    return documents.groupBy("source").agg(F.sum("size").alias("source_size"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The words that the mix takes from each document, and its source's size and target."""
    documents = table(spark, tables, "documents").select("doc_id", "source", measured(F.col("text")).alias("measured"))
    documents = stored(documents.select("doc_id", "source", "measured.*"), "document-sizes")  # the texts are read once
    mix = mixed(documents, source_targets(source_sizes(documents)), F.col("doc_id"), F.col("variety"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("bigint").alias("taken"), "copies")
