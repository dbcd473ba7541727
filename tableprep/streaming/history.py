"""Keep the history of a value for each key as periods, corrected when late records land.

Deliveries are Parquet files of records, each saying which value a key has from
some day on.  A run merges only the files that no earlier run has merged.  Of a
key's records for one day the one with the greatest record number counts, so
neither the order nor the number of deliveries matters, and merging one again
changes nothing.

The stored table holds one row for each key and day with a record, also for days
on which the value stays the same: a late record may split the period that such
a day confirms.  The rows that open a period are marked and carry its end, so
reading the history is a plain filter.  Each run rewrites the buckets of its own
keys only (see :mod:`tableprep.streaming.buckets`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import window as W
from pyspark.sql.streaming import StreamingQuery

from tableprep.streaming.buckets import BUCKET, BUCKETS, merge_batch, read_buckets
from tableprep.streaming.landing import batch_name, start, write_batch


def merge_history(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    schema: T.StructType,
    key: str,
    value: str,
    day: str,
    record: str,
    incomplete: str | None = None,
    available_now: bool = True,
    processing_time: str = "10 seconds",
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start merging the Parquet files landing below ``landing`` into the history in ``table``.

    ``schema`` is that of the files; ``key``, ``value``, ``day`` (a date) and
    ``record`` (the record number) name its columns.  Null is a value like any
    other; records without a key or day go to the folder ``incomplete``.
    Returns the running query, as :func:`tableprep.streaming.merge_landing` does.
    """
    table = table.rstrip("/")
    incomplete = incomplete or f"{table}.incomplete"

    def periods(rows: DataFrame) -> DataFrame:
        days = rows.groupBy(BUCKET, key, "valid_from").agg(F.max(F.struct("record", value)).alias("last"))
        days = days.select(BUCKET, key, "valid_from", "last.*")
        latest_first = W.Window.partitionBy(BUCKET, key).orderBy(F.desc("valid_from"))
        opens = ~F.lead(F.struct(value)).over(latest_first).eqNullSafe(F.struct(value))
        later = latest_first.rowsBetween(W.Window.unboundedPreceding, -1)
        return days.withColumn("opens", opens).withColumn("valid_to", F.min(F.when(F.col("opens"), F.col("valid_from"))).over(later))

    def merge(batch: DataFrame, batch_id: int) -> None:
        usable = F.col(key).isNotNull() & F.col(day).isNotNull()
        write_batch(batch.filter(~usable), batch_id, incomplete)
        rows = batch.filter(usable).select(
            key, value, F.col(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
            F.col(record).alias("record"), F.lit(None).cast("boolean").alias("opens"),
        )
        merge_batch(rows, table, batch_name(batch.sparkSession, checkpoint, batch_id), key, periods, buckets)

    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", "36500d").parquet(landing)
    return start(stream, merge, checkpoint, available_now, processing_time)


def history_table(spark: SparkSession, table: str) -> DataFrame:
    """The periods of the last complete version: key, value, ``valid_from`` and ``valid_to`` (the next period's start, or null)."""
    return read_buckets(spark, table).filter("opens").drop("record", "opens")
