"""Differential check against pandas' CSV reader on invented files.

Values and types agree, except for the deliberate difference asserted below:
an integer column with a missing cell stays bigint here, where pandas turns
it into float64.
"""

import io
import math

import pandas as pd
import pytest
from pyspark.sql import types as T

from conftest import lines_frame
from tableprep.sources.csv import parse_csv_lines

# Invented rows: padded numbers, quoted commas and line feeds, doubled quotes,
# missing-cell tokens, the name "Nan", booleans and an integer column with a gap.
TEXT = (
    "id,name,dept,salary,flag,gap\n"
    '1,Ann," Sales, EMEA",100.5,True,7\n'
    '2,"Bo ""B""",NA,200,false,\n'
    '3,"Cy\nDe",Eng , 300 ,TRUE,9\n'
    " 4 ,Nan,#N/A,NaN,False,10\n"
    "5,,null,1e3,true,11\n"
)

SPARK_TO_PANDAS = {T.LongType(): "int64", T.DoubleType(): "float64", T.StringType(): "object", T.BooleanType(): "bool"}


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return a == b


def test_matches_pandas(spark):
    expected = pd.read_csv(io.StringIO(TEXT))
    read = parse_csv_lines(lines_frame(spark, {"staff.csv": TEXT}))
    assert read.schema.names == list(expected.columns)
    for field in read.schema.fields:
        if field.name == "gap":
            assert field.dataType == T.LongType() and str(expected[field.name].dtype) == "float64"
        else:
            assert SPARK_TO_PANDAS[field.dataType] == str(expected[field.name].dtype), field.name
    got = sorted(read.rows().collect(), key=lambda r: r.id)
    assert len(got) == len(expected)
    for row, (_, want) in zip(got, expected.sort_values("id").iterrows()):
        for name in expected.columns:
            value = want[name]
            value = None if isinstance(value, float) and math.isnan(value) else value
            if name == "gap" and value is not None:
                value = int(value)
            if hasattr(value, "item"):
                value = value.item()
            assert _same(row[name], value), (name, row[name], value)


@pytest.mark.parametrize("extra", ["6,F,G,1,True,1,surplus\n", "7\n"])
def test_ragged_records(spark, extra):
    text = TEXT + extra
    read = parse_csv_lines(lines_frame(spark, {"staff.csv": text}))
    if extra.count(",") > 5:
        with pytest.raises(Exception):
            pd.read_csv(io.StringIO(text))
        assert [tuple(r) for r in read.rejects().collect()] == [("staff.csv", 8, 7)]
    else:
        assert pd.read_csv(io.StringIO(text)).shape[0] == read.rows().count() == 6
