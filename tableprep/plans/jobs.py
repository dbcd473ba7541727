"""End-to-end jobs over CSV landing folders, each taking input and output paths.

Every job checks its input before touching any output, reads the CSV with
the rules of :mod:`tableprep.sources.csv`, and writes the records it rejects
(more cells than the header) to a side folder as Parquet with their file, line
and cells; runs add to that folder.  Each job parses its input once (see
:func:`tableprep.sources.csv.open_csv`).
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep import storage
from tableprep.operators.fill import fill_missing
from tableprep.operators.filters import filter_equals
from tableprep.operators.offset import skip_rows_in_file_order
from tableprep.sinks.files import write_csv, write_csv_file, write_parquet
from tableprep.sinks.rewrite import recover_interrupted_swap, rewrite_csv_files, rewrite_csv_in_place
from tableprep.sources.csv import CsvRead, header_names, open_csv, open_records, read_by_header, read_csv, records_from_lines

log = logging.getLogger(__name__)


def _require(spark: SparkSession, path: str | Sequence[str]) -> None:
    for name in [path] if isinstance(path, str) else path:
        if not storage.exists(spark, name):
            raise FileNotFoundError(f"input {name} does not exist")


def _side(path: str, rejects: str | None) -> str:
    return rejects or path.rstrip("/") + ".rejects"


@contextmanager
def _open(spark: SparkSession, src: str | Sequence[str], schema=None, quoted: bool = True, types=None) -> Iterator[CsvRead]:
    _require(spark, src)
    with open_csv(spark, src, schema, quoted, types=types) as read:
        yield read


def _require_column(read: CsvRead, column: str) -> None:
    if column not in read.schema.names:
        raise ValueError(f"no column named exactly {column!r}; columns are {read.schema.names}")


def csv_to_parquet(
    spark: SparkSession,
    src: str | Sequence[str],
    dst: str,
    rejects: str | None = None,
    schema: T.StructType | None = None,
    quoted: bool = True,
    keep_order: bool = False,
    fill: bool = False,
    types: tuple[T.DataType, ...] | None = None,
) -> CsvRead:
    """Convert the CSV files below ``src``, or the files it lists, to one typed Parquet folder at ``dst``.

    ``keep_order`` stores rows in file-name then line order (a distributed
    range sort), so the Parquet read in storage order gives the CSV order.
    ``fill`` zero-fills missing cells first.  Column names are kept exactly as
    the header has them; ``types`` declares the column types by position
    instead of inferring them.
    """
    with _open(spark, src, schema, quoted, types) as read:
        rows = read.rows(with_source=keep_order)
        if fill:
            rows = fill_missing(rows)
        if keep_order:
            keys = ["source_file", "line_no"]
            rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*keys)
        write_parquet(rows, dst)
        read.write_rejects(_side(dst, rejects))
    return read


# Declared types of the measurement columns (index, height, weight), by position.
MEASUREMENT_TYPES = (T.LongType(), T.DoubleType(), T.DoubleType())


def body_csv_to_parquet(spark: SparkSession, src: str, dst: str) -> CsvRead:
    """Convert unquoted measurement CSV files, stored in file then line order.

    Column names are the header's as written; types are declared by position.
    """
    return csv_to_parquet(spark, src, dst, quoted=False, keep_order=True, types=MEASUREMENT_TYPES)


def convert_and_skip(spark: SparkSession, src: str, dst: str, n: int = 10) -> DataFrame:
    """Convert measurement CSV files to Parquet, then read it back without its first n records."""
    body_csv_to_parquet(spark, src, dst)
    return skip_rows_in_file_order(spark, dst, n)


def clean_to_parquet(spark: SparkSession, src: str, dst: str, rejects: str | None = None) -> CsvRead:
    """Convert CSV files to Parquet with every missing cell zero-filled; the input is not changed."""
    return csv_to_parquet(spark, src, dst, rejects, fill=True)


def clean_csv(spark: SparkSession, path: str, rejects: str | None = None) -> CsvRead:
    """Rewrite the CSV folder or file at ``path`` in place with missing cells zero-filled; a file stays a file."""
    recover_interrupted_swap(spark, path)
    _require(spark, path)
    return rewrite_csv_in_place(spark, path, fill_missing, rejects_path=_side(path, rejects))


def filter_csv(
    spark: SparkSession,
    src: str,
    dst: str,
    column: str = "Department",
    value: str = "Engineering",
    rejects: str | None = None,
    schema: T.StructType | None = None,
) -> CsvRead:
    """Export the records whose ``column`` equals ``value`` exactly to a CSV folder; gaps stay."""
    with _open(spark, src, schema) as read:
        _require_column(read, column)
        write_csv(filter_equals(read.rows(), column, value), dst)
        read.write_rejects(_side(dst, rejects))
    print(dst)
    return read


def clean_and_filter(
    spark: SparkSession,
    src: str,
    dst: str,
    column: str = "Department",
    value: str = "Engineering",
    rejects: str | None = None,
) -> DataFrame:
    """Zero-fill the CSV folder or file ``src`` in place, then export its matching rows to ``dst``.

    The column is checked before the input is touched.  Both outputs come from
    one parse; the export is written first, while the input is still in place.
    The export of a folder is a folder, that of a file is a file.  Returns the
    export read back.
    """
    recover_interrupted_swap(spark, src)
    if storage.is_file(spark, src):
        schema = clean_files(spark, [src], dst, column, value, rejects or _side(src, None)).schema
        print(dst)
        return read_csv(spark, dst, schema).rows()
    with _open(spark, src) as read:
        _require_column(read, column)
        write_csv(filter_equals(fill_missing(read.rows()), column, value), dst)
        rewrite_csv_in_place(spark, src, fill_missing, rejects_path=_side(src, rejects), source=read)
    print(dst)
    return read_csv(spark, dst, read.schema).rows()


def clean_files(
    spark: SparkSession,
    files: Sequence[str],
    extract: str,
    column: str = "Department",
    value: str = "Engineering",
    rejects: str | None = None,
    schema: T.StructType | None = None,
) -> CsvRead:
    """Zero-fill CSV files in place, each staying one file, and write the matching rows to one CSV file, ``extract``.

    Nothing is changed if a file or its ``column`` is absent, or if ``extract``
    is one of the files.  The extract is ordered by file name, then record; it
    is written first.  Other files beside those named are not touched.
    """
    for path in files:
        if not storage.exists(spark, path):
            recover_interrupted_swap(spark, path)
            _require(spark, path)
    if storage.qualify(spark, extract) in {storage.qualify(spark, path) for path in files}:
        raise ValueError(f"the extract {extract} is one of the files to clean")
    with open_csv(spark, files, schema) as read:
        having = header_names(read.records).filter(F.array_contains("names", column)).count()
        if having < len(set(files)):
            raise ValueError(f"{len(set(files)) - having} of the files have no column named exactly {column!r}")
        rows = fill_missing(read.rows(with_source=True))
        names = storage.file_numbers(spark, files).select("source_file", "path")
        chosen = filter_equals(rows, column, value).join(names, "source_file").drop("source_file")
        write_csv_file(chosen, extract, order_by=["path", "line_no"])
        rewrite_csv_files(spark, files, fill_missing, rejects_path=_side(extract, rejects), source=read)
    return read


def merge_by_header(spark: SparkSession, src: str | Sequence[str], dst: str, rejects: str | None = None) -> CsvRead:
    """Convert CSV files with different headers to one Parquet folder, matching columns by name.

    See :func:`tableprep.sources.csv.read_by_header`.
    """
    _require(spark, src)
    with open_records(spark, src) as records:
        read = read_by_header(records)
        write_parquet(read.rows(), dst)
        read.write_rejects(_side(dst, rejects))
    return read


def export_by_value(
    spark: SparkSession,
    src: str,
    dst: str,
    column: str = "Department",
    rejects: str | None = None,
) -> DataFrame:
    """Split CSV records into one CSV folder per exact value of ``column``.

    Folders are ``dst/<column>_value=<value>`` (null has its own folder); each
    holds whole records with a header.  Returns, per value, the number of
    records written, counted from the folders read back.
    """
    folder = f"{column}_value"
    with _open(spark, src) as read:
        _require_column(read, column)
        # Rebalancing by the value gives each folder few, well-sized files:
        # adaptive execution merges small values and splits a value holding
        # a large share of the rows, instead of every task writing a file
        # into every folder.
        rows = read.rows().withColumn(folder, F.col(column)).hint("rebalance", folder)
        write_csv(rows, dst, partition_by=[folder])
        read.write_rejects(_side(dst, rejects))
    return count_by_folder(spark, dst, read.schema, folder).withColumnRenamed(folder, column)


def count_by_folder(spark: SparkSession, path: str, schema: T.StructType, folder: str) -> DataFrame:
    """Records per ``folder=value`` sub-folder of a CSV folder written by this library.

    The files come from Spark's CSV writer, so Spark's own reader (one task per
    file, quoted line feeds allowed) reads them back; the folder value is read
    as text, exactly as written.
    """
    written = (
        spark.read.schema(T.StructType(schema.fields + [T.StructField(folder, T.StringType())]))
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
    return written.groupBy(folder).agg(F.count(F.lit(1)).alias("records"))


def count_data_lines(lines: DataFrame) -> DataFrame:
    """Data records of unquoted CSV lines: non-empty lines minus one header per file.

    One partial-then-final aggregate; memory does not grow with the input.
    """
    text = F.col("line") != ""
    return lines.agg(
        (F.count(F.when(text, F.lit(1))) - F.count_distinct(F.when(text, F.col("file_name"))))
        .cast("bigint")
        .alias("row_count")
    )


def count_csv_rows(spark: SparkSession, path: str) -> int:
    """Count the data records of unquoted CSV files below ``path`` and print the time taken."""
    _require(spark, path)
    scan = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(path)
    lines = scan.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    return timed_count(lines)


def timed_count(lines: DataFrame) -> int:
    """Count the data records of unquoted CSV lines and print the count with the seconds taken."""
    started = time.perf_counter()
    count = count_data_lines(lines).first()["row_count"]
    print(f"rows: {count}  seconds: {time.perf_counter() - started:.3f}")
    return count


def count_records(lines: DataFrame, quoted: bool = True) -> DataFrame:
    """Data records in numbered CSV lines, where quoted cells may hold line feeds."""
    records = records_from_lines(lines, quoted)
    return records.agg(F.count(F.when(~F.col("is_header"), F.lit(1))).cast("bigint").alias("record_count"))
