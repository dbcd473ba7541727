"""Global aggregates, planned as partial then final aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.arith import EXACT


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row: the number of rows, repeats and rows with nulls included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sum_values(df: DataFrame, column: str, name: str = "total") -> DataFrame:
    """One row: the exact sum of non-null values as ``decimal(38,0)``; 0 when there are none.

    Summing in decimal keeps the total exact even where partial sums leave the
    64-bit range.
    """
    total = F.sum(df[column].cast(EXACT))
    return df.agg(F.coalesce(total, F.lit(0).cast(EXACT)).cast(EXACT).alias(name))
