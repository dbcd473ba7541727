"""Jobs whose results are written out by hand: merged files, reports, and what is logged."""

import logging
import os

import pytest
from conftest import lines_frame, write_files
from pyspark.sql import functions as F

from tableprep.plans import jobs, tables
from tableprep.sources.csv import parse_csv_lines, read_by_header

HEADER = "EmployeeID,FirstName,LastName,Department,Salary\n"


def test_inference_logs_the_rejected_records(spark, caplog):
    lines = lines_frame(spark, {"x.csv": "a,b\n1,2\n1,2,3\n1,2,3,4\n", "y.csv": "a,b\n1,2\n"})
    with caplog.at_level(logging.WARNING):
        assert parse_csv_lines(lines).rows().count() == 2
    assert "2 records have more cells than the header and are rejected; the first is in x.csv, line 3" in caplog.text


def test_counting_reports_rows_and_seconds(spark, workdir, capsys):
    rows = [("a", 1, "h"), ("a", 2, "1"), ("a", 3, ""), ("b", 1, "h"), ("b", 2, "1"), ("b", 3, "1")]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{workdir}/body_lines.parquet")
    assert [tuple(r) for r in tables.body_csv_row_count(spark, workdir).collect()] == [(3,)]
    assert "rows: 3  seconds: " in capsys.readouterr().out


def test_measurements_keep_their_header_names_and_order(spark, workdir):
    # Invented measurements.
    write_files(f"{workdir}/in", {"a.csv": '"Index", Height(Inches)", "Weight(Pounds)"\n1, 60.5, 101.25\n2, 61, 102 \n'})
    jobs.body_csv_to_parquet(spark, f"{workdir}/in", f"{workdir}/out")
    found = spark.read.parquet(f"{workdir}/out")
    assert found.columns == ["Index", ' Height(Inches)"', ' "Weight(Pounds)"']
    assert [tuple(r) for r in found.collect()] == [(1, 60.5, 101.25), (2, 61.0, 102.0)]
    assert [tuple(r) for r in jobs.convert_and_skip(spark, f"{workdir}/in", f"{workdir}/out2", 1).collect()] == [(2, 61.0, 102.0)]


def test_records_of_a_file_need_not_meet_in_one_task(spark):
    cells = F.when(F.col("id") == 0, F.array(F.lit("a"), F.lit("b"))).otherwise(F.array(F.col("id").cast("string"), F.lit("x")))
    records = spark.range(500).select(F.concat(F.lit("a"), F.col("id") * 0).alias("file_name"), F.col("id").alias("line_no"), (F.col("id") == 0).alias("is_header"), cells.alias("cells"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for files too large for it
    try:
        rows = read_by_header(records).rows()
        assert rows.count() == 499
        assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
