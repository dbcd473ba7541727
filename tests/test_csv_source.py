"""CSV records, cells, missing tokens, inference and typing, on invented files."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import lines_frame, write_files
from tableprep.sources.csv import (
    MISSING_TOKENS,
    column_types,
    infer_schema,
    parse_csv_lines,
    read_csv,
    records_from_lines,
)
from tableprep.sources.lines import read_lines

STAFF = T.StructType(
    [
        T.StructField("EmployeeID", T.LongType()),
        T.StructField("FirstName", T.StringType()),
        T.StructField("LastName", T.StringType()),
        T.StructField("Department", T.StringType()),
        T.StructField("Salary", T.DoubleType()),
    ]
)

# Invented employee files with quoting, a multi-line cell, tokens, padding,
# a short record, an over-long record, empty lines and a repeated record.
FILES = {
    "a.csv": (
        "EmployeeID,FirstName,LastName,Department,Salary\n"
        "1,Ann,Lee,Engineering,100.0\n"
        '2,"Bo ""B""",Ray,"Sales, EMEA",200\n'
        "\n"
        '3,"Cy\nDe",Fox,engineering,NaN\n'
        " 4 ,Nan,NA,Engineering , 300.5 \n"
        "5,Eve\n"
        "6,Flo,Gil,HR,1.0,extra\n"
        "6,Flo,Gil,HR,1.0,extra\n"
        "7,,#N/A,null,\n"
    ),
    "b.csv": "EmployeeID,FirstName,LastName,Department,Salary\n\n8,\"Ida,\",Jo,Engineering,1e3\n",
}


def test_records_keep_quoted_commas_and_line_feeds(spark):
    records = records_from_lines(lines_frame(spark, FILES)).orderBy("file_name", "line_no").collect()
    data = [(r.file_name, r.line_no, list(r.cells)) for r in records if not r.is_header]
    assert data[0] == ("a.csv", 2, ["1", "Ann", "Lee", "Engineering", "100.0"])
    assert data[1] == ("a.csv", 3, ["2", 'Bo "B"', "Ray", "Sales, EMEA", "200"])
    assert data[2] == ("a.csv", 5, ["3", "Cy\nDe", "Fox", "engineering", "NaN"])
    assert ("b.csv", 3, ["8", "Ida,", "Jo", "Engineering", "1e3"]) in data
    headers = [r for r in records if r.is_header]
    assert [(r.file_name, r.line_no) for r in headers] == [("a.csv", 1), ("b.csv", 1)]


def test_typed_rows_tokens_padding_and_rejects(spark):
    read = parse_csv_lines(lines_frame(spark, FILES))
    assert read.schema == STAFF
    rows = {(r.EmployeeID, r.FirstName): r for r in read.rows().collect()}
    assert rows[(3, "Cy\nDe")].Salary is None
    padded = rows[(4, "Nan")]
    assert padded.LastName is None and padded.Department == "Engineering " and padded.Salary == 300.5
    short = rows[(5, "Eve")]
    assert short.LastName is None and short.Salary is None
    gaps = rows[(7, None)]
    assert gaps.LastName is None and gaps.Department is None and gaps.Salary is None
    assert rows[(8, "Ida,")].Salary == 1000.0
    rejects = sorted(tuple(r) for r in read.rejects().collect())
    assert rejects == [("a.csv", 9, 6), ("a.csv", 10, 6)]
    assert read.rows().count() == 7


def test_declared_schema_gives_same_rows_and_nulls_unparsable_numbers(spark):
    lines = lines_frame(spark, FILES)
    inferred = sorted(map(tuple, parse_csv_lines(lines).rows().collect()), key=repr)
    declared = sorted(map(tuple, parse_csv_lines(lines, STAFF).rows().collect()), key=repr)
    assert inferred == declared
    odd = lines_frame(spark, {"c.csv": "EmployeeID,FirstName,LastName,Department,Salary\n7f,A,B,C,1d\n"})
    row = parse_csv_lines(odd, STAFF).rows().first()
    assert row.EmployeeID is None and row.Salary is None


def test_inference_rules(spark):
    # Invented columns: integers with a gap, a 19-digit id, booleans, a date,
    # '7f', an all-missing column and text that appears only in the last row.
    text = (
        "i,big,flag,day,odd,empty,late\n"
        "1,9007199254740993,True,2024-01-01,7f,,a1\n"
        ",9223372036854775807,false,2024-01-02,1.5,NA,2\n"
        "3,-9223372036854775808,TRUE,2024-01-03,2,,x\n"
    )
    types = {r.column_name: r.inferred_type for r in column_types(records_from_lines(lines_frame(spark, {"t.csv": text}))).collect()}
    assert types == {
        "i": "bigint",
        "big": "bigint",
        "flag": "boolean",
        "day": "string",
        "odd": "string",
        "empty": "double",
        "late": "string",
    }
    over = "n\n9223372036854775808\n"
    types = {r.column_name: r.inferred_type for r in column_types(records_from_lines(lines_frame(spark, {"o.csv": over}))).collect()}
    assert types == {"n": "double"}


def test_every_missing_token_is_null_and_nan_name_is_not(spark):
    body = "".join(f'{i},"{t}",Nan\n' for i, t in enumerate(MISSING_TOKENS))
    read = parse_csv_lines(lines_frame(spark, {"m.csv": "id,v,w\n" + body}))
    rows = read.rows().collect()
    assert len(rows) == len(MISSING_TOKENS)
    assert all(r.v is None for r in rows)
    assert all(r.w == "Nan" for r in rows)


def test_headers_that_disagree_are_refused(spark):
    lines = lines_frame(spark, {"a.csv": "x,y\n1,2\n", "b.csv": "x,z\n3,4\n"})
    with pytest.raises(ValueError):
        infer_schema(records_from_lines(lines))


def _random_csv(rng, n_rows):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(["id", "name", "note"])
    pieces = ["a", "b", ",", '"', "\n", " ", "x y", "é", ""]
    for i in range(n_rows):
        name = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 6)))
        note = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 4)))
        writer.writerow([i, name, note])
    return out.getvalue()


def test_matches_python_csv_module_on_random_files(spark):
    rng = random.Random(7)
    files = {f"f{k}.csv": _random_csv(rng, rng.randint(0, 40)) for k in range(6)}
    expected = []
    for name, text in files.items():
        for rec in list(csv.reader(io.StringIO(text)))[1:]:
            if rec == []:
                continue
            cells = [None if c in MISSING_TOKENS else c for c in rec]
            expected.append((int(rec[0]), cells[1], cells[2]))
    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("note", T.StringType())]
    )
    for block_lines, group_blocks in ((2, 2), (3, 1), (1, 3), (256, 1024), (1 << 20, 1024)):
        read = parse_csv_lines(lines_frame(spark, files), schema, block_lines=block_lines, group_blocks=group_blocks)
        assert sorted(map(tuple, read.rows().collect()), key=repr) == sorted(expected, key=repr)


def test_unquoted_dialect_keeps_header_names_as_written(spark):
    text = '"Index", Height(Inches)", "Weight(Pounds)"\n1, 61.25, 140.5\n2, 70.1, 155.75 \n\n'
    read = parse_csv_lines(lines_frame(spark, {"hw.csv": text, "only_header.csv": text.split("\n")[0] + "\n"}), quoted=False)
    assert read.schema.names == ["Index", ' Height(Inches)"', ' "Weight(Pounds)"']
    assert sorted(map(tuple, read.rows().collect())) == [(1, 61.25, 140.5), (2, 70.1, 155.75)]


def test_file_reader_numbers_lines_across_splits(spark, workdir):
    rows = "".join(f"{i},name{i},{'x' * (i % 7)}\n" for i in range(3000))
    files = {"landing/dt=1/big.csv": "id,name,pad\n" + rows, "landing/dt=2/small.csv": "id,name,pad\n5,a,b\n", "landing/skip.txt": "no"}
    root = write_files(workdir, files)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        lines = read_lines(spark, root)
        assert lines.filter(F.col("file_name") == "landing/dt=1/big.csv").select(F.max("line_no")).first()[0] == 3001
        got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got[("landing/dt=1/big.csv", 1)] == "id,name,pad"
    assert got[("landing/dt=1/big.csv", 2001)] == "1999,name1999," + "x" * (1999 % 7)
    assert got[("landing/dt=2/small.csv", 2)] == "5,a,b"
    assert not any(name.endswith(".txt") for name, _ in got)
    assert read_csv(spark, root).rows().count() == 3001


def test_blank_and_repeated_header_names(spark, workdir):
    lines = lines_frame(spark, {"h.csv": "a,,A,b\n1,2,3,4\n"})
    read = parse_csv_lines(lines)
    assert read.schema.names == ["a0", "_c1", "A2", "b"]
    read.rows().write.parquet(workdir + "/named")
    assert spark.read.parquet(workdir + "/named").columns == ["a0", "_c1", "A2", "b"]


def test_byte_order_mark_and_crlf_files(spark, workdir):
    # Invented export with a byte-order mark, CRLF line ends and a quoted line break.
    text = "\ufeffid,name\r\n1,Ann\r\n2,\"B\r\nC\"\r\n"
    with open(workdir + "/export.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    read = read_csv(spark, workdir)
    assert read.schema.names == ["id", "name"]
    assert sorted(map(tuple, read.rows().collect())) == [(1, "Ann"), (2, "B\nC")]


def test_quote_within_a_plain_cell_is_text(spark):
    # Invented records; the second name holds an inch mark.
    rows = "".join(f"{i},name{i}\n" for i in range(2, 100))
    read = parse_csv_lines(lines_frame(spark, {"a.csv": 'id,name\n0,Ada\n1,6" Bo\n' + rows + '100,"x, ""y""\nz"\n,\n'}))
    found = {r.id: r.name for r in read.rows().collect()}
    assert len(found) == 102 and found[1] == '6" Bo' and found[100] == 'x, "y"\nz' and found[None] is None


def test_long_quoted_record_is_split_in_linear_time(spark):
    record = ",".join(['"a, b"'] * 16000)
    records = records_from_lines(lines_frame(spark, {"a.csv": record + "\n"}))
    assert records.first().cells == ["a, b"] * 16000


def test_file_ending_inside_quotes_is_an_error(spark):
    lines = lines_frame(spark, {"good.csv": "a,b\n1,2\n", "bad.csv": "a,b\n1,2\n3,\"x\n" + "4,5\n" * 20})
    for block_lines in (4, 256):
        with pytest.raises(Exception, match="bad.csv ends inside a quoted cell of the record on line 3"):
            parse_csv_lines(lines, block_lines=block_lines, group_blocks=2)


def test_named_files_are_read_whatever_their_names(spark, workdir):
    write_files(workdir, {"one.txt": 'a,b\n1,6" pipe\n', "two.CSV": 'a,b\n2,"7"", long"\n', "other.csv": "a,b\n3,no\n"})
    with gzip.open(workdir + "/three.csv.gz", "wt") as out:
        out.write("a,b\n4,gz\n")
    rows = read_csv(spark, [f"{workdir}/{name}" for name in ("one.txt", "two.CSV", "three.csv.gz")]).rows()
    assert sorted(map(tuple, rows.collect())) == [(1, '6" pipe'), (2, '7", long'), (4, "gz")]


def test_text_is_shuffled_once(spark):
    lines = spark.range(3000).select(F.concat(F.lit("a"), F.col("id") % 2).alias("file_name"), (F.col("id") + 1).alias("line_no"), F.lit('x,"y",z').alias("line"))
    records = records_from_lines(lines.repartition(3))
    assert len(records.collect()) == 3000
    plan = records._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    text = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert len([line for line in text if "ReusedExchange" not in line]) == 1 < len(text)
