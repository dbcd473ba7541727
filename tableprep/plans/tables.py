"""Ready-made jobs over a folder of stored tables (``<tables>/<name>.parquet``).

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame.  Inferring types, offsets, ranges and the timed count start Spark
jobs at once; all else runs when the caller acts on the result.  The tables are:

* ``staff``: employee records (EmployeeID, FirstName, LastName, Department, Salary);
* ``staff_lines`` / ``body_lines``: raw landed CSV files as numbered lines
  (file_name, file_time, line_no, line) of employee records and of height and
  weight measurements;
* ``department_names``: abbreviated department names and their full names;
* ``body_metrics``: stored measurements (Index, Height_Inches, Weight_Pounds);
* ``int_values``: integer values (seq, x); ``power_cases``: (case_id, base, power).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep.functions.arith import EXACT, exact_square, int_power, is_divisible_by, is_even
from tableprep.functions.text import format_template
from tableprep.operators.aggregates import row_count, sum_values
from tableprep.operators.fill import fill_missing
from tableprep.operators.filters import filter_equals, filter_values, map_values
from tableprep.operators.offset import skip_rows_by_key, skip_rows_in_file_order
from tableprep.plans.jobs import MEASUREMENT_TYPES, count_records, timed_count
from tableprep.sources.csv import column_types, parse_csv_lines, records_from_lines
from tableprep.sources.tables import int_range, read_parquet

# Declared schema of the employee CSV files.
STAFF_SCHEMA = T.StructType(
    [
        T.StructField("EmployeeID", T.LongType()),
        T.StructField("FirstName", T.StringType()),
        T.StructField("LastName", T.StringType()),
        T.StructField("Department", T.StringType()),
        T.StructField("Salary", T.DoubleType()),
    ]
)

# Column names given to the measurement columns, by position.
BODY_COLUMNS = ("Index", "Height_Inches", "Weight_Pounds")

BODY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in zip(BODY_COLUMNS, MEASUREMENT_TYPES)])


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{tables.rstrip('/')}/{name}.parquet")


# Employee table --------------------------------------------------------------


def staff_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored employee row exactly as stored."""
    return _table(spark, tables, "staff")


def staff_filled(spark: SparkSession, tables: str) -> DataFrame:
    """Employee rows with every missing cell zero-filled (text gets "0")."""
    return fill_missing(_table(spark, tables, "staff"))


def staff_in_department(
    spark: SparkSession, tables: str, column: str = "Department", value: str = "Engineering"
) -> DataFrame:
    """Employee rows whose department equals the value exactly."""
    return filter_equals(_table(spark, tables, "staff"), column, value)


def staff_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of employee rows."""
    return row_count(_table(spark, tables, "staff"))


def staff_greetings(
    spark: SparkSession, tables: str, prefix: str = "Hello, ", suffix: str = "!"
) -> DataFrame:
    """A greeting per employee: prefix, given name as stored, suffix."""
    staff = _table(spark, tables, "staff")
    return staff.select("EmployeeID", format_template(F.col("FirstName"), prefix, suffix).alias("message"))


def staff_full_departments(spark: SparkSession, tables: str) -> DataFrame:
    """Employee rows with abbreviated department names replaced by full ones.

    ``department_names`` lists (entry_id, abbreviation, full_name); the latest
    complete entry of an abbreviation counts, and it must match exactly.  A
    name is replaced once; departments without an entry stay as they are.
    """
    listed = _table(spark, tables, "department_names").dropna(subset=["abbreviation", "full_name"])
    names = listed.groupBy("abbreviation").agg(F.max_by("full_name", "entry_id").alias("full_name"))
    staff = _table(spark, tables, "staff")
    named = staff.join(names, staff["Department"] == names["abbreviation"], "left")
    return named.withColumn("Department", F.coalesce("full_name", "Department")).select(staff.columns)


# Landed employee CSV files ---------------------------------------------------


def _staff_lines(spark: SparkSession, tables: str) -> DataFrame:
    return _table(spark, tables, "staff_lines")


def staff_csv_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Typed employee records of the landed CSV files, types inferred over all files.

    The rejected records are counted in the log; :func:`staff_csv_rejects` lists them.
    """
    return parse_csv_lines(_staff_lines(spark, tables)).rows()


def staff_csv_rows_declared(spark: SparkSession, tables: str) -> DataFrame:
    """Typed employee records of the landed CSV files, read with the declared schema (one pass)."""
    return parse_csv_lines(_staff_lines(spark, tables), STAFF_SCHEMA).rows()


def staff_csv_types(spark: SparkSession, tables: str) -> DataFrame:
    """The type inferred for each header column of the landed employee files."""
    records = records_from_lines(_staff_lines(spark, tables))
    return column_types(records).select("column_name", "position", "inferred_type")


def staff_csv_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Employee records holding more cells than their file's header, with file and line."""
    return parse_csv_lines(_staff_lines(spark, tables), STAFF_SCHEMA).rejects()


def staff_csv_record_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of data records in the landed employee files (multi-line records count once)."""
    return count_records(_staff_lines(spark, tables))


# Landed measurement CSV files ------------------------------------------------


def body_csv_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Measurement records of the landed files, one record per line, named by position."""
    return parse_csv_lines(_table(spark, tables, "body_lines"), BODY_SCHEMA, quoted=False).rows()


def body_csv_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of data records in the landed measurement files; counts at once and prints the seconds taken."""
    count = timed_count(_table(spark, tables, "body_lines"))
    return spark.range(1).select(F.lit(count).cast("bigint").alias("row_count"))


def body_after_first_rows(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Stored measurements without the first n rows in storage order."""
    return skip_rows_in_file_order(spark, f"{tables.rstrip('/')}/body_metrics.parquet", n)


def weight_on_height(spark: SparkSession, tables: str) -> DataFrame:
    """The least-squares line that predicts weight from height, over rows with both measures.

    ``slope`` and ``intercept`` are null without two different heights;
    ``r_squared`` also if all weights are equal.
    """
    height, weight = F.col("Height_Inches"), F.col("Weight_Pounds")
    measured = _table(spark, tables, "body_metrics").dropna(subset=["Height_Inches", "Weight_Pounds"])
    sloped, varied = F.min(height) < F.max(height), F.min(weight) < F.max(weight)
    return measured.agg(
        F.count(F.lit(1)).alias("measurements"),
        F.when(sloped, F.regr_slope(weight, height)).alias("slope"),
        F.when(sloped, F.regr_intercept(weight, height)).alias("intercept"),
        F.when(sloped & varied, F.regr_r2(weight, height)).alias("r_squared"),
    )


# Integer values --------------------------------------------------------------


def _ints(spark: SparkSession, tables: str) -> DataFrame:
    return _table(spark, tables, "int_values")


def even_values(spark: SparkSession, tables: str) -> DataFrame:
    """Integer rows whose value is divisible by two."""
    ints = _ints(spark, tables)
    return ints.filter(is_even(F.col("x")))


def squared_values(spark: SparkSession, tables: str) -> DataFrame:
    """Integer rows with the exact square of the value."""
    ints = _ints(spark, tables)
    return ints.withColumn("squared", exact_square(F.col("x")))


def mapped_values(spark: SparkSession, tables: str) -> DataFrame:
    """Integer rows with f(x) = 3x + 1, computed exactly."""
    return map_values(_ints(spark, tables), "x", lambda x: (x.cast(EXACT) * 3 + 1).cast(EXACT))


def multiples_of_three(spark: SparkSession, tables: str) -> DataFrame:
    """Integer rows whose value a predicate accepts: here, divisible by three."""
    return filter_values(_ints(spark, tables), "x", lambda x: is_divisible_by(x, 3))


def values_total(spark: SparkSession, tables: str) -> DataFrame:
    """Exact total of the non-null integer values."""
    return sum_values(_ints(spark, tables), "x")


def values_after_first_rows(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Integer rows without the n with the smallest position."""
    return skip_rows_by_key(_ints(spark, tables), n, "seq")


def powers(spark: SparkSession, tables: str) -> DataFrame:
    """Every base raised to its exponent, exactly."""
    cases = _table(spark, tables, "power_cases")
    return cases.select("case_id", "base", "power", int_power(F.col("base"), F.col("power")).alias("powered"))


# Generated ranges sized by the integer table ----------------------------------


def _range_size(spark: SparkSession, tables: str) -> int:
    return _ints(spark, tables).count()


def range_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The integers 0 to n-1, n being the number of integer rows."""
    return int_range(spark, _range_size(spark, tables))


def range_total(spark: SparkSession, tables: str) -> DataFrame:
    """Sum of 0 to n-1 as a distributed aggregate; 0 for n of 0 or 1."""
    ids = int_range(spark, _range_size(spark, tables))
    return ids.agg(F.coalesce(F.sum("id"), F.lit(0)).cast("bigint").alias("total"))


def range_squares(spark: SparkSession, tables: str) -> DataFrame:
    """Each integer 0 to n-1 with its square."""
    ids = int_range(spark, _range_size(spark, tables))
    return ids.select(F.col("id").alias("x"), (F.col("id") * F.col("id")).alias("squared"))


def range_evens(spark: SparkSession, tables: str) -> DataFrame:
    """The even integers from 0 to n-1."""
    return int_range(spark, _range_size(spark, tables), step=2).select(F.col("id").alias("x"))
