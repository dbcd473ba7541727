"""Numbered lines of text files, read in parallel splits.

Spark's text reader splits large files into blocks and reads them in
parallel, but does not number lines.  CSV ingestion needs the physical line
number of every record (to report rejected records and to key incremental
loads), so this module numbers lines without ever funnelling a file through
one task:

1. each split reports how many lines it holds (a small aggregate: one row per
   split, not per line);
2. a window over each file's splits turns those counts into offsets;
3. the offsets are joined back by split, and a line's number is its split's
   offset plus its position inside the split.

The position inside a split comes from ``monotonically_increasing_id``, whose
low bits count rows within a task; lines of one split are contiguous and in
file order inside their task, and file scans are partitioned the same way on
every recomputation, so the numbering is stable across executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep import storage


def read_lines(spark: SparkSession, path: str | Sequence[str], glob: str = "*.csv", line_feeds_only: bool = False) -> DataFrame:
    """Read every file below ``path`` (recursively) as numbered lines.

    Returns ``file_name`` (path relative to ``path``), ``line_no`` (from 1) and
    ``line`` (text without its line feed; LF, CRLF and CR all end a line, and
    a byte-order mark opening a file is dropped).  Files whose names do not match
    ``glob`` are ignored, as are Spark's own ``_SUCCESS`` and hidden files.
    If ``path`` is a file itself, or a list of files, these are read whatever
    their names; for a list, ``file_name`` is the full path.  With
    ``line_feeds_only`` carriage returns are text, so that lines can be written back unchanged.
    """
    if not isinstance(path, str):
        path, root, glob = list(path), None, "*"
    else:
        root = storage.qualify(spark, path)
        if storage.is_file(spark, path):
            root, glob = root.rpartition("/")[0], "*"
    scan = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(path, lineSep="\n" if line_feeds_only else None)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("pos"),
            F.col("value").alias("line"),
        )
    )
    return number_lines(scan, root)


def file_name(path: Column, root: str | None) -> Column:
    """A file's path relative to ``root``, or the whole path if it lies elsewhere."""
    if not root:
        return path
    prefix = root + "/"
    return F.when(F.startswith(path, F.lit(prefix)), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def number_lines(scan: DataFrame, root: str | None = None) -> DataFrame:
    """Number the lines of a text scan carrying ``file_path``, ``split_start``, ``pos``, ``line``."""
    splits = scan.groupBy("file_path", "split_start").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("split_lines")
    )
    by_file = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "file_path",
        "split_start",
        "first_pos",
        F.coalesce(F.sum("split_lines").over(by_file), F.lit(0)).alias("lines_before"),
    )
    # One short row a split, of which the driver holds a list anyway: the text itself is not shuffled for this.
    numbered = scan.join(F.broadcast(offsets), ["file_path", "split_start"])
    name = file_name(F.col("file_path"), root)
    line_no = F.col("lines_before") + F.col("pos") - F.col("first_pos") + 1
    # A byte-order mark opening a file is an encoding marker, not text.
    marked = (line_no == 1) & F.startswith("line", F.lit("\uFEFF"))
    line = F.when(marked, F.substring("line", 2, 1 << 30)).otherwise(F.col("line"))
    return numbered.select(name.alias("file_name"), line_no.alias("line_no"), line.alias("line"))
