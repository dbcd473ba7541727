"""Exact medians, pay reports and the robust line against plain Python versions, on invented numbers."""

import random
import statistics

import numpy as np

from conftest import lines_frame
from pyspark.sql import functions as F

from tableprep.operators.medians import exact_medians
from tableprep.operators.robust_fit import robust_line
from tableprep.plans.pay import current_records, department_pay


def test_medians_equal_sorted_ones(spark, monkeypatch):
    monkeypatch.setattr("tableprep.operators.medians.RANGES", 8)
    rng = random.Random(7)
    rows = [("half", rng.choice([rng.gauss(0, 1), rng.gauss(0, 1e9), 5.0])) for _ in range(1001)]
    rows += [(None, x) for x in (1.7e308, -1.7e308, 1.6e308, -1e-300)] + [("one", 3.0), ("even", 1.0), ("even", 2.0)]
    rows += [("gaps", None), ("gaps", float("nan")), ("gaps", -0.0), ("gaps", 4.0), ("none", None)]
    found = exact_medians(spark.createDataFrame(rows, "g string, x double"), ["g"], "x").collect()
    groups = {}
    for g, x in rows:
        if x is not None and x == x:
            groups.setdefault(g, []).append(x / 2)
    assert {r.g: r["median"] for r in found} == {g: 2 * statistics.median(x) for g, x in groups.items()}


def test_pay_counts_each_employee_once_and_zero_as_missing(spark):
    header = "EmployeeID,FirstName,LastName,Department,Salary\n"
    files = {
        "a.csv": header + "1,A,A,Sales,10\n2,B,B,Sales,20\n3,C,C,Sales,0\n4,D,D,,40\n,E,E,Sales,99\n",
        "b.csv": header + "1,A,A,sales,30\n5,F,F,Sales,50\n6,G,G,Legal,NA\n",
    }
    lines = lines_frame(spark, files).withColumn("file_time", F.when(F.col("file_name") == "a.csv", F.lit("2026-01-01")).otherwise(F.lit("2026-01-02")).cast("timestamp"))
    found = {r.Department: tuple(r)[1:] for r in department_pay(current_records(lines)).collect()}
    assert found == {
        "Sales": (3, 2, 70.0, 35.0, 35.0),
        "sales": (1, 1, 30.0, 30.0, 30.0),
        "Legal": (1, 0, None, None, None),
        None: (1, 1, 40.0, 40.0, 40.0),
    }


def test_robust_line_resists_planted_errors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(170, 9, 400)
    y = 0.9 * x - 85 + rng.normal(0, 4, 400)
    y[::9] *= 0.45  # in the wrong unit
    rows = [(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0), (1.0, None), (float("nan"), 1.0), (1.0, float("inf"))]
    found = robust_line(spark.createDataFrame(rows, "x double, y double"), "x", "y").first()
    design = np.c_[np.ones(400), x - x.mean()]
    plain = line = np.linalg.lstsq(design, y, rcond=None)[0]
    threshold = 2 * np.median(abs(y - design @ line))
    for _ in range(500):  # reweighted least squares, far slower to converge
        weight = np.minimum(1, threshold / np.maximum(abs(y - design @ line), 1e-300))
        line = np.linalg.solve(design.T @ (design * weight[:, None]), design.T @ (weight * y))
    assert found.measurements == 400
    assert np.allclose([found.slope, found.intercept, found.threshold], [line[1], line[0] - line[1] * x.mean(), threshold], rtol=1e-9)
    assert abs(line[0] - plain[0]) > 1


def test_robust_line_of_odd_tables(spark):
    fit = lambda *rows: tuple(robust_line(spark.createDataFrame(list(rows), "x double, y double"), "x", "y").first())
    assert fit() == (0, None, None, None)
    assert fit((1.0, 2.0), (1.0, 3.0)) == (2, None, None, None)
    assert fit((0.0, 1.0), (1.0, 3.0), (2.0, 5.0)) == (3, 2.0, 1.0, 0.0)
