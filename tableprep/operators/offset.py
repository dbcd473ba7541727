"""Drop the first n rows of a table in its stored order and keep all the rest.

This is an OFFSET with no LIMIT.  Spark's ``offset`` after a global sort
funnels every row through one partition, so neither function here sorts the
table: both find where the first n rows end with a small query, then keep
the rest with a plain filter that stays partitioned and pushes into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Key ranges that one pass counts.
RANGES = 4096


def skip_rows_by_key(df: DataFrame, n: int, key: str) -> DataFrame:
    """Drop the ``n`` rows with the smallest ``key`` (unique integers giving the stored order).

    The key of the n-th row is found by counting the rows of ``RANGES`` key
    ranges, then those of the range that holds it, and so on: a few
    passes, at most seven, whatever ``n`` and the number of rows are.

    Rows with a null key come last, in no order: an ``n`` that drops some of
    them but not all is an error, as is a repeated key at the cut.
    """
    if n <= 0:
        return df
    k = df[key]
    keys = df.select(k.cast("bigint").alias("k"))
    rows, keyed, low, high = keys.agg(F.count(F.lit(1)), F.count("k"), F.min("k"), F.max("k")).first()
    if n >= rows:
        return df.filter(F.lit(False))
    if n > keyed:
        raise ValueError(f"only {keyed} of {rows} rows have a {key}; the others have no order")
    return df.filter(k.isNull() | (k > F.lit(_nth_smallest(keys, n, low, high))))


def _nth_smallest(keys: DataFrame, n: int, low: int, high: int) -> int:
    while True:
        width = (high - low) // RANGES + 1
        inside = keys.filter(F.col("k").between(low, high))
        counts = inside.groupBy(F.expr(f"k div {width}L").alias("range")).agg(
            F.count(F.lit(1)).alias("rows"), F.min("k").alias("low"), F.max("k").alias("high")
        )
        for found in sorted(counts.collect(), key=lambda r: r["low"]):
            if n <= found["rows"]:
                break
            n -= found["rows"]
        if n == found["rows"]:
            return found["high"]
        if found["low"] == found["high"]:
            raise ValueError(f"the key {found['low']} is repeated at the cut")
        low, high = found["low"], found["high"]


def skip_rows_in_file_order(spark: SparkSession, path: str, n: int) -> DataFrame:
    """Read Parquet at ``path`` and drop its first ``n`` rows in storage order.

    Storage order is files in path order, rows in their stored order.  Only
    the row counts of the first (at most n) files are collected; the rest is
    a filter on each row's file path and row index.
    """
    scan = spark.read.parquet(path)
    cols = scan.columns
    pos = scan.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )
    if n <= 0:
        return scan
    counts = (
        pos.groupBy("__file")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("__file")
        .limit(n)
        .collect()
    )
    skipped = 0
    for row in counts:
        if skipped + row["rows"] >= n:
            cut_file, cut_row = row["__file"], n - skipped
            keep = (F.col("__file") > F.lit(cut_file)) | (
                (F.col("__file") == F.lit(cut_file)) & (F.col("__row") >= F.lit(cut_row))
            )
            return pos.filter(keep).select(*[pos[c] for c in cols])
        skipped += row["rows"]
    return scan.filter(F.lit(False))
