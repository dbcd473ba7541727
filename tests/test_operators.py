"""Operators and exact arithmetic on invented rows, odd rows included."""

import math

import pytest
from pyspark.sql import functions as F
from tableprep.functions.text import format_template
from tableprep.operators.aggregates import row_count, sum_values
from tableprep.operators.offset import skip_rows_by_key, skip_rows_in_file_order

BIG = 2**63 - 1
SMALL = -(2**63)


@pytest.fixture()
def staff(spark):
    # Invented employee rows with repeats, nulls, NaN and near-variants of a department.
    rows = [
        (1, "Ann", "Lee", "Engineering", 10.0),
        (1, "Ann", "Lee", "Engineering", 10.0),
        (2, None, " Ray ", "engineering", float("nan")),
        (None, "Cy", None, " Engineering", None),
        (4, "Dee", "Fox", "Engineering ", 0.0),
        (5, "Eve", "Gil", None, 5.5),
    ]
    return spark.createDataFrame(rows, "EmployeeID bigint, FirstName string, LastName string, Department string, Salary double")


def test_row_count_and_sum(spark):
    ints = spark.createDataFrame([(1,), (2,), (3,), (None,)], "x bigint")
    assert row_count(ints).first()[0] == 4
    assert sum_values(ints, "x").first()[0] == 6
    empty = spark.createDataFrame([(None,)], "x bigint")
    assert sum_values(empty, "x").first()[0] == 0
    huge = spark.createDataFrame([(BIG,), (BIG,), (SMALL,), (5,)], "x bigint")
    assert int(sum_values(huge, "x").first()[0]) == BIG + BIG + SMALL + 5
    assert str(sum_values(huge, "x").schema["total"].dataType) == "DecimalType(38,0)"


def test_format_template(spark):
    df = spark.createDataFrame([("Ann",), (" Bø ",), (None,)], "name string")
    got = [r.m for r in df.select(format_template(F.col("name"), "Hello, ", "!").alias("m")).collect()]
    assert got == ["Hello, Ann!", "Hello,  Bø !", None]


@pytest.mark.parametrize("n", [0, 1, 10, 11, 1000])
def test_skip_rows_by_key(spark, n):
    df = spark.range(0, 11).select(F.col("id").alias("seq"), (F.col("id") * 7).alias("x")).repartition(3)
    kept = sorted(r.seq for r in skip_rows_by_key(df, n, "seq").collect())
    assert kept == list(range(min(n, 11), 11))


@pytest.mark.parametrize("scale", [1, 3, 2**50 + 1])
def test_skip_rows_by_key_for_any_offset(spark, scale):
    df = spark.range(0, 5000, 1, 7).select(((F.col("id") - 2300) * scale).alias("seq"))
    for n in (10, 2500, 4990):
        kept = skip_rows_by_key(df, n, "seq").agg(F.count("seq"), F.min("seq")).first()
        assert tuple(kept) == (5000 - n, (n - 2300) * scale)


def test_skip_rows_by_key_with_unordered_rows(spark):
    df = spark.createDataFrame([(SMALL,), (BIG,), (3,), (3,), (None,), (None,)], "seq bigint")
    assert sorted(r.seq or 0 for r in skip_rows_by_key(df, 1, "seq").collect()) == [0, 0, 3, 3, BIG]
    assert [r.seq for r in skip_rows_by_key(df, 4, "seq").collect()] == [None, None]
    assert skip_rows_by_key(df, 6, "seq").count() == 0
    for n in (2, 5):
        with pytest.raises(ValueError):
            skip_rows_by_key(df, n, "seq")


def test_skip_rows_in_file_order(spark, workdir):
    one = workdir + "/one"
    spark.range(0, 25).coalesce(1).write.parquet(one)
    assert [r.id for r in skip_rows_in_file_order(spark, one, 10).collect()] == list(range(10, 25))
    many = workdir + "/many"
    spark.range(0, 21).repartitionByRange(7, "id").sortWithinPartitions("id").write.parquet(many)
    for n in (0, 1, 3, 10, 20, 21, 50):
        got = sorted(r.id for r in skip_rows_in_file_order(spark, many, n).collect())
        assert got == list(range(min(n, 21), 21))
    plan = skip_rows_in_file_order(spark, many, 10)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
from hypothesis import strategies as st

_BASES = st.one_of(st.none(), st.integers(-3, 3), st.integers(-(10**13), 10**13), st.sampled_from([BIG, SMALL]))
_POWERS = st.one_of(st.none(), st.integers(-3, 140))
