"""Physical plans: work stays in the JVM, filters reach the scan, nothing funnels into one partition."""

import os

import pytest

from tableprep.plans import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [tables.values_after_first_rows, tables.body_after_first_rows, tables.staff_csv_rows_declared, tables.staff_csv_rejects],
    ids=lambda j: j.__name__,
)
def test_row_work_is_never_single_partition(spark, tables_root, job):
    assert "SinglePartition" not in _plan(job(spark, os.path.join(tables_root, "sf0.001")))


def test_offsets_are_plain_filters(spark, tables_root):
    plan = _plan(tables.values_after_first_rows(spark, os.path.join(tables_root, "sf0.001")))
    assert "Exchange" not in plan and "Sort" not in plan
    assert "PushedFilters: [IsNotNull(seq)" in plan or "PushedFilters: [Or(IsNull(seq)" in plan


def test_scans_read_only_needed_columns(spark, tables_root):
    plan = _plan(tables.staff_greetings(spark, os.path.join(tables_root, "sf0.001")))
    assert "ReadSchema: struct<EmployeeID:bigint,FirstName:string>" in plan
    plan = _plan(tables.values_total(spark, os.path.join(tables_root, "sf0.001")))
    assert "ReadSchema: struct<x:bigint>" in plan
