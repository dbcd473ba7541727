"""Parquet tables and generated integer ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """All rows and columns of a Parquet file or folder, exactly as stored."""
    return spark.read.parquet(path)


def int_range(spark: SparkSession, n: int, num_partitions: int | None = None, step: int = 1) -> DataFrame:
    """The integers 0 to n-1 (every ``step``-th from 0) as one ``id bigint`` column, generated in parallel."""
    return spark.range(0, max(int(n), 0), step, num_partitions)
