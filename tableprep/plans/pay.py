"""Pay reports over the current staff records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators.medians import exact_medians
from tableprep.plans.tables import STAFF_SCHEMA
from tableprep.sources.csv import parse_csv_lines
from tableprep.sources.tables import read_parquet
from tableprep.storage import work_table


def current_records(lines: DataFrame) -> DataFrame:
    """The employee record delivered last for each EmployeeID: of the newest file, then the greatest name, then line."""
    rows = parse_csv_lines(lines, STAFF_SCHEMA).rows(with_source=True).filter("EmployeeID is not null")
    times = lines.groupBy(F.col("file_name").alias("source_file")).agg(F.max("file_time").alias("file_time"))
    cells = F.struct(*STAFF_SCHEMA.names[1:])
    latest = F.max_by(cells, F.struct("file_time", "source_file", "line_no")).alias("cells")
    return rows.join(times, "source_file").groupBy("EmployeeID").agg(latest).select("EmployeeID", "cells.*")


def department_pay(staff: DataFrame) -> DataFrame:
    """Headcount, and sum, mean and exact median of the salaries, of each Department value; null is one of them.

    A salary of 0, null or NaN is missing: zero-filled files give the same report.
    """
    salary = F.when(~F.isnan("Salary") & (F.col("Salary") != 0), F.col("Salary"))
    staff = work_table(staff.select("Department", salary.alias("Salary")), "current-pay")
    report = staff.groupBy("Department").agg(
        F.count("*").alias("employees"), F.count("Salary").alias("salaries"), F.sum("Salary").alias("total_salary"), F.avg("Salary").alias("mean_salary")
    )
    medians = exact_medians(staff, ["Department"], "Salary").toDF("of", "median_salary")
    return report.join(medians, F.expr("Department <=> of"), "left").drop("of")


def department_pay_report(spark: SparkSession, tables: str) -> DataFrame:
    """Headcount and pay per department, each employee counted once, with the record delivered last."""
    return department_pay(current_records(read_parquet(spark, f"{tables.rstrip('/')}/staff_lines.parquet")))
