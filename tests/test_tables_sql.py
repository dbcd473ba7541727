"""Each table job equals its DuckDB statement over the stored tables."""

import decimal
import glob
import math
import os

import duckdb
import pytest

from tableprep.plans import tables
from tableprep.plans.sql import load


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, repr(x)) for x in r))


def _folders(root):
    names = ["sf0.001", "odd"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]


@pytest.fixture(scope="module")
def duck(tables_root):
    cons = {}
    for folder in _folders(tables_root):
        con = duckdb.connect()
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cons[folder] = con
    return cons


def test_inferred_staff_types(spark, duck):
    for folder in duck:
        got = [tuple(r) for r in tables.staff_csv_types(spark, folder).orderBy("position").collect()]
        assert got == [
            ("EmployeeID", 1, "bigint"),
            ("FirstName", 2, "string"),
            ("LastName", 3, "string"),
            ("Department", 4, "string"),
            ("Salary", 5, "double"),
        ]
