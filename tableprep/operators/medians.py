"""Exact medians of many groups at once, without sorting a group.

Values are counted per group first.  For each middle rank an interval of values
is known that holds it; the counts of ``RANGES`` equal parts of the interval
tell which part that is, and its smallest and greatest value bound the next
interval, until it is a single value.  Each round is one aggregate over the
counted values, so a group may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprep.storage import work_table

RANGES = 1024


def exact_medians(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """The columns ``by`` and ``median``: the middle value, or the mean of the two middle ones, as double.

    Null and NaN values do not count; a group without others has no row.  A
    null in ``by`` is a group like any other.
    """
    key = F.struct(*by) if by else F.struct(F.lit(0).alias("all"))
    number = F.col(value).cast("double")
    counts = df.filter(number.isNotNull() & ~F.isnan(number)).groupBy(key.alias("key"), number.alias("v")).agg(F.count("*").alias("n"))
    counts = work_table(counts, "value-counts")
    total = counts.groupBy("key").agg(F.sum("n").alias("total"), F.min("v").alias("low"), F.max("v").alias("high"))
    ranks = F.explode(F.array_distinct(F.array(F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2))))
    state = work_table(total.select("key", ranks.alias("rank"), F.lit(0).cast("bigint").alias("before"), "low", "high"), "middle-ranks")

    in_order = Window.partitionBy("key", "rank").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    while not state.filter("low < high").isEmpty():
        searched = state.filter("low < high").withColumnRenamed("key", "of")
        inside = counts.join(searched, F.expr("key <=> of and v between low and high"))
        share = (F.col("v") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)  # halves cannot overflow
        part = F.least(F.floor(share * RANGES), F.lit(RANGES - 1))
        parts = inside.groupBy("key", "rank", "before", part.alias("part")).agg(F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        parts = parts.withColumn("upto", F.col("before") + F.sum("n").over(in_order))
        found = parts.filter("rank < upto and rank >= upto - n").select("key", "rank", (F.col("upto") - F.col("n")).alias("before"), "low", "high")
        state = work_table(state.filter("low = high").union(found), "middle-ranks")
    medians = state.groupBy("key").agg((F.min("low") / 2 + F.max("low") / 2).alias("median"))
    return medians.select(*[F.col("key")[name].alias(name) for name in by], "median")
