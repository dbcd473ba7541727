"""A straight line that outliers hardly pull.

Beyond a threshold a row's loss grows with its residual only, not with the
square (Huber's loss).  Which rows lie beyond it, and on which side, settles the
best line as two linear equations; the line they give settles the rows anew.
Each step is one aggregate of a few sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep.operators.medians import exact_medians

STEPS = 60
_RESULT = T.StructType(
    [T.StructField("measurements", T.LongType())] + [T.StructField(name, T.DoubleType()) for name in ("slope", "intercept", "threshold")]
)


def robust_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """``measurements``, ``slope``, ``intercept`` and ``threshold`` of the line that predicts ``y`` from ``x``; one row.

    threshold: twice the median distance from the least-squares line.  Rows
    where either number is null, NaN or infinite are left out.  Without two
    different ``x`` all but the count are null.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).filter(finite(F.col("x")) & finite(F.col("y")))
    about = rows.agg(F.count("*").alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"), F.min("x").alias("low"), F.max("x").alias("high")).first()
    if not about.n or about.low == about.high:
        return _row(df, about.n)
    # Centred, so that no precision is lost to large sums.
    rows = rows.select((F.col("x") - about.x).alias("x"), (F.col("y") - about.y).alias("y"))
    slope, level = _solved(rows, F.lit(True), F.lit(0))
    residual = lambda: F.col("y") - (level + slope * F.col("x"))
    threshold = 2 * exact_medians(rows.select(F.abs(residual()).alias("r")), [], "r").first()["median"]
    loss = lambda: F.sum(F.when(F.abs(residual()) <= threshold, residual() ** 2 / 2).otherwise(threshold * F.abs(residual()) - threshold**2 / 2))
    if threshold > 0:
        least = rows.agg(loss()).first()[0]
        for _ in range(STEPS):
            near = F.abs(residual()) <= threshold
            before = slope, level
            aim = _solved(rows, near, F.signum(residual()) * threshold)
            for part in (1.0, 0.5, 0.25, 0.125, 2.0**-6, 2.0**-12):  # a full step but where it would overshoot
                slope, level = (b + part * (a - b) for a, b in zip(aim, before))
                found = rows.agg(loss()).first()[0]
                if found <= least:
                    break
            else:
                slope, level = before
                break
            if found >= least * (1 - 1e-15) and max(abs(slope - before[0]), abs(level - before[1])) <= 1e-13 * (1 + abs(slope) + abs(level)):
                break
            least = found
    return _row(df, about.n, slope, about.y + level - slope * about.x, threshold)


def _solved(rows: DataFrame, near: Column, pull: Column) -> tuple[float, float]:
    """Slope and level where the residuals of near rows balance the pull of the others."""
    x, y = F.col("x"), F.col("y")
    total = lambda near_rows, others=F.lit(0.0): F.sum(F.when(near, near_rows).otherwise(others))
    s = rows.agg(
        total(F.lit(1.0)).alias("n"), total(x).alias("x"), total(x * x).alias("xx"), total(y, pull).alias("y"), total(x * y, x * pull).alias("xy")
    ).first()
    determinant = s.n * s.xx - s.x * s.x
    if determinant <= 0:
        raise ArithmeticError("too few rows lie near the line to fit it")
    return (s.n * s.xy - s.x * s.y) / determinant, (s.xx * s.y - s.x * s.xy) / determinant


def _row(df: DataFrame, *values) -> DataFrame:
    return df.sparkSession.createDataFrame([(*values, *[None] * (4 - len(values)))], _RESULT)
