"""Keep a profile of a CSV landing folder's columns without reading a file twice.

Each run reads the files that no earlier run has read and stores one summary for
each file and column: exact counts and extremes, a HyperLogLog sketch for the
number of different values and a KLL sketch for quantiles.  Their size has a
bound that does not depend on the file.  The profile combines the summaries, so
its error does not grow with the number of runs: different values are estimated
with a standard error of 0.8%, quantiles are off by about half a percent in rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tableprep import storage
from tableprep.sources.lines import number_lines
from tableprep.streaming.landing import landing_stream, read_batch, start, write_batch

#: Base-2 logarithm of the HyperLogLog sketches' size, and the KLL sketches' size.
DISTINCT_SIZE, QUANTILE_SIZE = 14, 800


def column_summaries(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """One summary for each ``source_file`` and column of ``schema``; lowest to quantiles are null for text."""
    parts, summaries = [F.count("*").alias("records")], []
    for i, field in enumerate(schema.fields):
        column = F.col(f"`{field.name}`")
        number = isinstance(field.dataType, T.NumericType)
        ordered = column.cast("double") if number else F.lit(None).cast("double")
        parts += [
            F.count(column).alias(f"values{i}"),
            F.hll_sketch_agg(column.cast("string"), DISTINCT_SIZE).alias(f"distinct{i}"),
            F.min(ordered).alias(f"lowest{i}"),
            F.max(ordered).alias(f"highest{i}"),
        ]
        if number:
            parts.append(F.kll_sketch_agg_double(ordered, QUANTILE_SIZE).alias(f"ranks{i}"))
        summaries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                "records",
                F.col(f"values{i}").alias("values"),
                F.col(f"distinct{i}").alias("distinct"),
                F.col(f"lowest{i}").alias("lowest"),
                F.col(f"highest{i}").alias("highest"),
                (F.when(F.col(f"values{i}") > 0, F.col(f"ranks{i}")) if number else F.lit(None).cast("binary")).alias("ranks"),
            )
        )
    return rows.groupBy("source_file").agg(*parts).select("source_file", F.inline(F.array(*summaries)))


def profile_landing(
    spark: SparkSession,
    landing: str,
    profile: str,
    checkpoint: str,
    schema: T.StructType,
    available_now: bool = True,
    processing_time: str = "10 seconds",
) -> StreamingQuery:
    """Start adding the CSV files landing below ``landing`` to the summaries in ``profile``.

    A batch repeated after a stop replaces its own summaries, so each file
    counts once.  Rejected records and unreadable files are listed beside the
    profile, see :mod:`tableprep.streaming.landing`.
    """
    root = storage.qualify(spark, landing)
    profile = profile.rstrip("/")

    def summarise(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch.withColumn("pos", F.monotonically_increasing_id()), root)
        with read_batch(lines, schema, True, batch_id, f"{profile}.rejects", f"{profile}.unreadable") as read:
            write_batch(column_summaries(read.rows(with_source=True), schema), batch_id, profile)

    return start(landing_stream(spark, landing), summarise, checkpoint, available_now, processing_time)


def landing_profile(spark: SparkSession, profile: str) -> DataFrame:
    """One row for each column, over all files profiled so far."""
    ranks = F.kll_merge_agg_double("ranks", QUANTILE_SIZE)
    columns = spark.read.parquet(profile).groupBy("column_name").agg(
        F.sum("records").alias("records"),
        F.sum(F.col("records") - F.col("values")).alias("missing"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_values"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        ranks.alias("ranks"),
    )
    quantile = lambda share: F.when(F.col("lowest").isNotNull(), F.kll_sketch_get_quantile_double("ranks", F.lit(share)))
    return columns.select(
        "column_name", "records", "missing", "distinct_values", "lowest",
        quantile(0.25).alias("q25"), quantile(0.5).alias("median"), quantile(0.75).alias("q75"), "highest",
    )
