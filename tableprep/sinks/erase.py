"""Erase records from CSV files in place, as for a deletion request.

Unlike a rewrite, this leaves every other line exactly as it is, and files
without such records are not touched.  Nothing that holds erased records stays
behind: staged copies hold only the lines kept, and each takes its file's place
in one rename, without a backup.  After a stop a file is either as before or
done, so a rerun finishes the rest.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep import storage
from tableprep.sinks.rewrite import COMPRESSED, recover_interrupted_swap
from tableprep.sources.csv import convert_cell, header_names, records_from_lines
from tableprep.sources.lines import read_lines

log = logging.getLogger(__name__)


def erase_records(spark: SparkSession, files: Sequence[str], column: str, chosen: Callable[[Column], Column]) -> DataFrame:
    """Remove the data records whose ``column`` holds a whole number that ``chosen`` accepts.

    Spaces around the number do not count.  Short and over-long records are
    removed too, each with all its lines.  Returns ``file_name`` (as given),
    ``records`` (data records before the run) and ``erased`` for every file.

    Nothing is changed if a file is absent or compressed, ends inside quotes,
    has a header without the column, or ends its lines in carriage returns
    alone.  A last line without a line feed gets one if its file is rewritten.
    """
    for path in files:
        if path.lower().endswith(COMPRESSED):
            raise ValueError(f"{path} is compressed; its records cannot be erased in place")
        if not storage.exists(spark, path):
            recover_interrupted_swap(spark, path)
            if not storage.exists(spark, path):
                raise FileNotFoundError(path)
    if not files:
        return spark.createDataFrame([], _COUNTS)
    for left in storage.leftovers(spark, files):
        log.warning("left over from a stopped rewrite, may hold records to erase: %s", left)

    lines = _raw_lines(spark, files)
    text = F.when(F.endswith("line", F.lit("\r")), F.substring("line", F.lit(1), F.length("line") - 1)).otherwise(F.col("line"))
    records = records_from_lines(lines.withColumn("line", text)).persist(StorageLevel.DISK_ONLY)
    staging = f"{files[0]}.staging-{storage.run_name()}-erase"
    try:
        headers = header_names(records).select("file_name", F.array_position("names", column).cast("int").alias("place"), "names")
        _check(headers, column)
        number = convert_cell(F.try_element_at("cells", F.col("place")), T.LongType())
        data = records.filter("not is_header").join(F.broadcast(headers.drop("names")), "file_name")
        data = data.withColumn("hit", F.coalesce(chosen(number), F.lit(False)))
        counts = data.groupBy("file_name").agg(F.count("*").alias("records"), F.count_if("hit").alias("erased"))
        found = {r.file_name: (r.records, r.erased) for r in counts.collect()}
        named = {path: found.get(storage.qualify(spark, path), (0, 0)) for path in files}
        touched = [path for path, (_, erased) in named.items() if erased]
        if touched:
            feeds = F.regexp_count(F.array_join("cells", ""), F.lit("\n"))
            gone = data.filter("hit").select("file_name", F.explode(F.sequence("line_no", F.col("line_no") + feeds)).alias("line_no"))
            kept = _raw_lines(spark, touched).join(gone, ["file_name", "line_no"], "left_anti")
            _replace(spark, touched, kept, staging)
    finally:
        records.unpersist()
        storage.delete_own(spark, staging)
    return spark.createDataFrame([(path, *n) for path, n in named.items()], _COUNTS)


_COUNTS = "file_name string, records bigint, erased bigint"


def _raw_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Numbered lines that keep their carriage returns."""
    return read_lines(spark, files, line_feeds_only=True)


def _check(headers: DataFrame, column: str) -> None:
    wrong = headers.filter((F.col("place") == 0) | F.exists("names", lambda name: F.contains(name, F.lit("\r")))).first()
    if wrong:
        reason = f"has no column named exactly {column!r}" if wrong["place"] == 0 else "ends lines in carriage returns alone"
        raise ValueError(f"{wrong['file_name']} {reason}; nothing was erased")


def _replace(spark: SparkSession, files: Sequence[str], lines: DataFrame, staging: str) -> None:
    """Write the lines of each file as one file, then put all in place."""
    marked = storage.byte_order_marks(spark, files)
    first = F.col("file_name").isin(marked) & (F.col("line_no") == 1)
    line = F.when(first, F.concat(F.lit("\uFEFF"), "line")).otherwise(F.col("line"))
    names = storage.file_numbers(spark, files).select(F.col("source_file").alias("file_name"), "file")
    placed = lines.withColumn("line", line).join(names, "file_name").repartition("file").sortWithinPartitions("file", "line_no")
    placed.select("file", "line").write.partitionBy("file").text(staging, compression="none", lineSep="\n")
    parts = storage.part_files(spark, staging, "file")
    storage.rename_all_over(spark, [(parts[str(number)], path) for number, path in enumerate(files)])
