"""CSV ingestion: records, cells, missing tokens, type inference and typing.

Input is a DataFrame of numbered lines (``file_name``, ``line_no``, ``line``),
as produced by :func:`tableprep.sources.lines.read_lines` or stored by a
landing process.  Two dialects are supported:

* ``quoted=True`` (RFC 4180): double quotes enclose cells, a quote inside a
  quoted cell is doubled, and a quoted cell may hold commas and line feeds, so
  a record can span several physical lines.
* ``quoted=False``: every non-empty line is one record and cells are split at
  every comma.  Records never span lines, so inputs split at any line.

Each file's first non-empty record is its header; empty lines outside quotes
are skipped.  A quote between other characters of a plain cell (``6" pipe``)
is text.  A cell equal to one of the missing tokens is null.  Numbers are
parsed after trimming spaces; text keeps its exact text.  Records with fewer
cells than the header are padded with nulls; records with more are rejected
and reported with their file and first line.

How records are found at scale
------------------------------
Whether a line starts a record depends on the quotes before it in its file.
The text is shuffled once, into blocks of ``block_lines`` (256) lines of a
file.  Each block tells how a reader leaves it that enters it outside quotes,
and one that enters it inside; these effects combine in order over the small
table of blocks, first within groups of ``group_blocks`` blocks, then over the
groups of a file.  With its entry state known, each block is cut into records
by itself, and only the parts of records that cross a block's edge are grouped.
No step puts a whole file in one task.  A file that ends inside a quoted cell
is an error that names the file and the record's line.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# The default missing-cell tokens of pandas' CSV reader (empty cell included).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Words read as booleans.
TRUE_WORDS = ("True", "TRUE", "true")
FALSE_WORDS = ("False", "FALSE", "false")

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))$"

# A cell after its comma: one that opens with a quote reaches to the comma after its closing quote.
_QUOTED_CELL = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'

# Within a block of lines, each after a line feed: a cell, a complete record, all complete records from the start,
# and the next record or, if it is not complete, the rest.
_CELL = r'(?:"(?:[^"]++|"")*+"[^,\n]*+|(?!")[^,\n]*+)'
_RECORD = rf"\n{_CELL}(?:,{_CELL})*+(?=\n|\z)"
_RECORDS = rf"\A(?:{_RECORD})*+"
_PIECE = rf"\G(?:{_RECORD}|(?s:.+))"

# What precedes a line that begins inside quotes.
_LINE_IN_QUOTES = '\n"'

# More characters than a text can hold.
_ALL = 2**31 - 1

DEFAULT_BLOCK_LINES = 256
DEFAULT_GROUP_BLOCKS = 1024


def records_from_lines(
    lines: DataFrame,
    quoted: bool = True,
    block_lines: int = DEFAULT_BLOCK_LINES,
    group_blocks: int = DEFAULT_GROUP_BLOCKS,
    keep_going: bool = False,
) -> DataFrame:
    """Assemble CSV records from numbered lines.

    Returns ``file_name``, ``line_no`` (first physical line of the record),
    ``is_header`` and ``cells`` (array of cell texts with quoting removed).
    With ``keep_going`` a file that ends inside a quoted cell is no error: it
    has one row, with the line where that record starts and null ``cells``.
    """
    lines = lines.select("file_name", "line_no", "line")
    records = _quoted_records(lines, block_lines, group_blocks, keep_going) if quoted else _plain_records(lines)
    record = F.col("record")
    quoted_cells = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_QUOTED_CELL), F.lit(1))
    # Most records hold no quote at all: split them at every comma and skip
    # the per-cell unquoting.
    cells = F.when(
        record.contains('"'), F.transform(quoted_cells if quoted else F.split(record, ",", -1), _unquote)
    ).otherwise(F.split(record, ",", -1))
    return records.select("file_name", "line_no", "is_header", cells.alias("cells"))


def _unquote(cell: Column) -> Column:
    wholly_quoted = cell.rlike(r'(?s)^".*"$')
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(wholly_quoted, F.regexp_replace(inner, '""', '"')).otherwise(cell)


def _plain_records(lines: DataFrame) -> DataFrame:
    text = lines.filter(F.col("line") != "")
    heads = text.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    # Joined by file and line, so that a large file is spread over all tasks.
    return text.join(heads.withColumn("head", F.lit(True)), ["file_name", "line_no"], "left").select(
        "file_name", "line_no", F.col("head").isNotNull().alias("is_header"), F.col("line").alias("record")
    )


def _quoted_records(lines: DataFrame, block_lines: int, group_blocks: int, keep_going: bool) -> DataFrame:
    # Never null, so that all steps below read the same shuffled text.
    block = F.coalesce(F.floor((F.col("line_no") - 1) / F.lit(block_lines)), F.lit(0))
    blocks = (
        lines.filter(F.col("file_name").isNotNull() & F.col("line_no").isNotNull() & F.col("line").isNotNull())
        .withColumn("blk", block)
        .repartition("file_name", "blk")
        .groupBy("file_name", "blk")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    )
    # Both sides stay partitioned by block: a broadcast of small inputs would leave all texts to few tasks.
    blocks = blocks.join(_entries(_effects(blocks), group_blocks, keep_going).hint("shuffle_hash"), ["file_name", "blk"])
    unclosed = blocks.filter("unclosed_at is not null").groupBy("file_name").agg(F.min("unclosed_at").alias("line_no"))
    blocks = blocks.filter("unclosed_at is null") if keep_going else blocks
    entered, left = F.col("entered_open"), F.col("left_open")

    # Each piece is one record, or the part of one that reaches over the block's start or end.
    text = F.concat(F.when(entered, _LINE_IN_QUOTES).otherwise("\n"), F.array_join("lines.line", "\n"))
    pieces = F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0))
    pieces = F.when(entered | text.contains('"'), pieces).otherwise(F.transform("lines.line", lambda x: F.concat(F.lit("\n"), x)))
    blocks = blocks.withColumn("pieces", pieces)
    count = F.size("pieces")
    starts = F.when(count == F.size("lines"), F.sequence(F.lit(0), count - 1)).otherwise(
        F.aggregate(
            "pieces",
            F.array(F.lit(0)),
            lambda found, piece: F.concat(found, F.array(F.element_at(found, -1) + _line_feeds(piece))),
        )
    )
    numbers = F.transform(starts, lambda start: F.get("lines", start)["line_no"])
    blocks = blocks.select("file_name", "blk", "header_line", "entered_open", "left_open", "opened_at", "pieces", numbers.alias("numbers"))

    first, last = F.when(entered, 1).otherwise(0), F.when(left, 1).otherwise(0)
    records = F.slice(F.arrays_zip("numbers", "pieces"), first + 1, F.greatest(count - first - last, F.lit(0)))
    whole = (
        blocks.select("file_name", "header_line", F.inline(records).alias("line_no", "piece"))
        .filter(F.col("piece") != "\n")
        .select("file_name", "line_no", "header_line", F.substring("piece", 2, _ALL).alias("record"))
    )

    # A record that reaches over blocks is put together from its parts: few are.
    continued = F.struct(
        F.col("opened_at").alias("line_no"),
        F.col("blk"),
        F.substring(F.get("pieces", F.lit(0)), 1 + len(_LINE_IN_QUOTES), _ALL).alias("part"),
    )
    opened = F.struct(
        F.get("numbers", count - 1).alias("line_no"),
        F.col("blk"),
        F.substring(F.get("pieces", count - 1), 2, _ALL).alias("part"),
    )
    parts = F.array_compact(F.array(F.when(entered, continued), F.when(left & ~(entered & (count == 1)), opened)))
    across = (
        blocks.filter(entered | left)
        .select("file_name", "header_line", F.inline(parts))
        .groupBy("file_name", "line_no")
        .agg(
            F.min("header_line").alias("header_line"),
            F.array_join(F.sort_array(F.collect_list(F.struct("blk", "part")))["part"], "\n").alias("record"),
        )
    )
    records = whole.unionByName(across).select(
        "file_name", "line_no", (F.col("line_no") == F.col("header_line")).alias("is_header"), "record"
    )
    if not keep_going:
        return records
    return records.union(unclosed.select("file_name", "line_no", F.lit(False), F.lit(None).cast("string")))


def _line_feeds(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n")))


def _effects(blocks: DataFrame) -> DataFrame:
    """What each block does to a reader that enters it outside or inside quotes.

    ``out_open`` and ``in_open`` tell whether the reader leaves it inside
    quotes, ``out_start`` and ``in_start`` on which of its lines the record
    then open began (null if before the block).
    """
    text = F.array_join("lines.line", "\n")
    quotes = text.contains('"')
    tail = {
        "out": F.when(quotes, F.regexp_replace(F.concat(F.lit("\n"), text), _RECORDS, "")).otherwise(""),
        "in": F.regexp_replace(F.concat(F.lit(_LINE_IN_QUOTES), text), _RECORDS, ""),
    }
    first_text = F.get(F.filter("lines", lambda x: x["line"] != ""), F.lit(0))["line_no"]
    tails = blocks.select("file_name", "blk", "lines", *[t.alias(name) for name, t in tail.items()])
    before = F.size("lines") - _line_feeds(F.col("in"))
    return tails.select(
        "file_name",
        "blk",
        (F.col("out") != "").alias("out_open"),
        (F.col("in") != "").alias("in_open"),
        F.when(F.col("out") != "", F.get("lines", F.size("lines") - _line_feeds(F.col("out")))["line_no"]).alias("out_start"),
        F.when((F.col("in") != "") & (before > 0), F.get("lines", before)["line_no"]).alias("in_start"),
        first_text.alias("first_text"),
    )


def _entries(blocks: DataFrame, group_blocks: int, keep_going: bool) -> DataFrame:
    """Whether each block is entered and left inside quotes, and where the record open at its start began.

    The effects of blocks combine in order, first within groups of
    ``group_blocks`` blocks, then over the groups of a file, so that no window
    partition holds all blocks of a large file.
    """
    blocks = _combined(blocks.withColumn("grp", F.coalesce(F.floor(F.col("blk") / F.lit(group_blocks)), F.lit(0))), ["file_name", "grp"], "blk")
    groups = blocks.groupBy("file_name", "grp").agg(
        *[F.max_by(f"all_{name}", "blk").alias(name) for name in _EFFECT], F.min("first_text").alias("first_text")
    )
    whole = Window.partitionBy("file_name")
    end = F.max_by(F.struct("all_out_open", "all_out_start"), "grp").over(whole)
    unclosed = F.format_string("%s ends inside a quoted cell of the record on line %d", "file_name", end["all_out_start"])
    groups = _combined(groups, ["file_name"], "grp").select(
        "file_name",
        "grp",
        F.coalesce("before_out_open", F.lit(False)).alias("group_open"),
        F.col("before_out_start").alias("group_start"),
        F.when(F.lit(not keep_going) & end["all_out_open"], F.raise_error(unclosed)).otherwise(F.min("first_text").over(whole)).alias("header_line"),
        F.when(end["all_out_open"], end["all_out_start"]).alias("unclosed_at"),
    )
    blocks = blocks.join(groups, ["file_name", "grp"])

    def given(outside: str, inside: str) -> Column:
        return F.when(F.col("group_open"), F.col(inside)).otherwise(F.col(outside))

    return blocks.select(
        "file_name",
        "blk",
        F.coalesce(given("before_out_open", "before_in_open"), "group_open").alias("entered_open"),
        given("all_out_open", "all_in_open").alias("left_open"),
        F.coalesce(given("before_out_start", "before_in_start"), "group_start").alias("opened_at"),
        "header_line",
        "unclosed_at",
    )


_EFFECT = ("out_open", "in_open", "out_start", "in_start")


def _combined(spans: DataFrame, by: list[str], order: str) -> DataFrame:
    """Add the joint effect of each span and all before it (``all_*``), and of those before it (``before_*``).

    A span whose effect does not depend on how it is entered settles the state;
    after it, or from the start, each span that turns the state counts.
    """
    ordered = Window.partitionBy(*by).orderBy(order)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = F.col("out_open") & ~F.col("in_open")
    spans = spans.withColumn("turns", F.sum(turns.cast("int")).over(so_far))
    settles = F.when(F.col("out_open") == F.col("in_open"), F.struct(F.col("out_open").cast("int").alias("open"), "turns"))
    spans = spans.withColumn("settled", F.last(settles, ignorenulls=True).over(so_far))
    for side, start in (("out", 0), ("in", 1)):
        state = F.coalesce(F.col("settled.open") - F.col("settled.turns"), F.lit(start)) + F.col("turns")
        spans = spans.withColumn(f"all_{side}_open", state % 2 != 0)
    for side, start in (("out", False), ("in", True)):
        entered = F.lag(f"all_{side}_open", 1, start).over(ordered)
        spans = spans.withColumn(f"start_{side}", F.when(entered, F.col("in_start")).otherwise(F.col("out_start")))
        spans = spans.withColumn(f"all_{side}_start", F.max(f"start_{side}").over(so_far))
    return spans.select("*", *[F.lag(f"all_{name}").over(ordered).alias(f"before_{name}") for name in _EFFECT])


def missing_to_null(cell: Column, tokens=MISSING_TOKENS) -> Column:
    """Null for a cell exactly equal (case-sensitive) to a missing token."""
    return F.when(cell.isin(list(tokens)), F.lit(None).cast("string")).otherwise(cell)


def column_types(records: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Infer each header column's type from all data cells, in one aggregate.

    Per column, over every non-missing data cell trimmed of spaces: ``bigint``
    if all are 64-bit integers; else ``double`` if all are decimal numbers;
    else ``boolean`` if all are true/false words; else ``string``.  A column
    with no such cell is ``double``.  Cells past the header's count are
    ignored.  Returns ``column_name``, ``position`` (from 1) and ``inferred_type``.
    """
    return _cell_statistics(records, tokens).filter(F.col("column_name").isNotNull())


def _cell_statistics(records: DataFrame, tokens) -> DataFrame:
    """:func:`column_types` for all cell positions, with what :func:`infer_schema` checks and reports.

    Each record with more cells than the header has one cell at the position
    after the last column, so its row counts the rejected records.
    """
    exploded = records.select(
        "is_header",
        F.when(~F.col("is_header"), F.struct("file_name", "line_no")).alias("place"),
        F.when(F.col("is_header"), F.size("cells")).alias("header_size"),
        F.posexplode("cells").alias("pos", "raw"),
    )
    cell = missing_to_null(F.col("raw"), tokens)
    text = F.trim(cell)
    data = ~F.col("is_header") & cell.isNotNull()
    stats = exploded.groupBy("pos").agg(
        F.min(F.when(F.col("is_header"), F.col("raw"))).alias("name"),
        F.max(F.when(F.col("is_header"), F.col("raw"))).alias("name_max"),
        F.min("header_size").alias("size_min"),
        F.max("header_size").alias("size_max"),
        F.count(F.when(data, F.lit(1))).alias("n"),
        F.count("place").alias("records"),
        F.min("place").alias("first_record"),
        F.bool_and(F.when(data, text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull())).alias("all_int"),
        F.bool_and(F.when(data, text.rlike(DECIMAL_PATTERN))).alias("all_dec"),
        F.bool_and(F.when(data, text.isin(list(TRUE_WORDS + FALSE_WORDS)))).alias("all_bool"),
    )
    inferred = (
        F.when(F.col("n") == 0, "double")
        .when(F.col("all_int"), "bigint")
        .when(F.col("all_dec"), "double")
        .when(F.col("all_bool"), "boolean")
        .otherwise("string")
    )
    return stats.select(
        F.col("name").alias("column_name"),
        (F.col("pos") + 1).cast("int").alias("position"),
        inferred.alias("inferred_type"),
        (F.col("name") == F.col("name_max")).alias("same_name"),
        (F.col("size_min") == F.col("size_max")).alias("same_width"),
        "records",
        "first_record",
    )


def infer_schema(records: DataFrame, tokens=MISSING_TOKENS) -> T.StructType:
    """Collect the inferred schema (one row per header column) to the driver, and log how many records it rejects."""
    statistics = _cell_statistics(records, tokens)
    # Records can be of any length, but only the first surplus position matters.
    width = F.max(F.when(F.col("column_name").isNotNull(), F.col("position"))).over(Window.partitionBy())
    rows = statistics.withColumn("width", width).filter(F.col("position") <= F.col("width") + 1).collect()
    for r in rows:
        if r.column_name is None and r.position == r.width + 1:
            log.warning(
                "%d records have more cells than the header and are rejected; the first is in %s, line %d",
                r.records, r.first_record.file_name, r.first_record.line_no,
            )
    rows = sorted((r for r in rows if r.column_name is not None), key=lambda r: r.position)
    if not rows:
        raise ValueError("no header record found: the input has no non-empty line")
    if not all(r.same_name and r.same_width for r in rows) or [r.position for r in rows] != list(
        range(1, len(rows) + 1)
    ):
        raise ValueError("the files disagree on their header; read them separately")
    names = column_names([r.column_name for r in rows])
    return T.StructType(
        [T.StructField(name, _TYPES[r.inferred_type], True) for name, r in zip(names, rows)]
    )


def declared_schema(records: DataFrame, types: Sequence[T.DataType]) -> T.StructType:
    """The header's column names with the given types, by position; reads only the headers."""
    headers = records.filter("is_header").select("cells").distinct().take(2)
    if len(headers) != 1:
        raise ValueError("the files disagree on their header; read them separately" if headers else "no header record found")
    names = column_names(headers[0].cells)
    if len(types) != len(names):
        raise ValueError(f"{len(types)} types are declared for the columns {names}")
    return T.StructType([T.StructField(name, t) for name, t in zip(names, types)])


def column_names(header: list[str]) -> list[str]:
    """Usable column names for a header, following Spark's CSV reader.

    A blank name becomes ``_c<i>`` and every copy of a repeated name gets its
    position appended (``a0``, ``a1``), i being the zero-based position; other
    names are kept exactly as written, spaces and quotes included.
    """
    seen: dict[str, int] = {}
    for name in header:
        if name.strip():
            seen[name.lower()] = seen.get(name.lower(), 0) + 1
    out = []
    for i, name in enumerate(header):
        if not name.strip():
            out.append(f"_c{i}")
        elif seen[name.lower()] > 1:
            out.append(f"{name}{i}")
        else:
            out.append(name)
    return out


_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "string": T.StringType(),
}


def convert_cell(raw: Column, dtype: T.DataType, tokens=MISSING_TOKENS) -> Column:
    """Type one raw cell: null for missing tokens and for numbers that do not parse."""
    cell = missing_to_null(raw, tokens)
    text = F.trim(cell)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        return F.when(text.isin(list(TRUE_WORDS)), F.lit(True)).when(
            text.isin(list(FALSE_WORDS)), F.lit(False)
        )
    if isinstance(dtype, T.StringType):
        return cell
    return text.try_cast(dtype)


def typed_rows(
    records: DataFrame, schema: T.StructType, with_source: bool = False, tokens=MISSING_TOKENS
) -> DataFrame:
    """Accepted data records typed by position into ``schema``.

    With ``with_source`` the result starts with ``source_file`` and
    ``line_no`` (the record's first line), which together key a record.
    """
    width = len(schema.fields)
    accepted = records.filter(~F.col("is_header") & (F.size("cells") <= width))
    cols = [
        convert_cell(F.try_element_at("cells", F.lit(i + 1)), f.dataType, tokens).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    if with_source:
        cols = [F.col("file_name").alias("source_file"), F.col("line_no")] + cols
    return accepted.select(*cols)


def rejected_rows(records: DataFrame, width: int) -> DataFrame:
    """Data records holding more cells than the header: ``file_name``, ``line_no``, ``cell_count``."""
    return records.filter(~F.col("is_header") & (F.size("cells") > width)).select(
        "file_name", "line_no", F.size("cells").cast("int").alias("cell_count")
    )


def rejected_records(records: DataFrame, width: int) -> DataFrame:
    """As :func:`rejected_rows`, with the records' ``cells``."""
    rejected = records.filter(~F.col("is_header") & (F.size("cells") > width))
    return rejected.select("file_name", "line_no", F.size("cells").cast("int").alias("cell_count"), "cells")


def header_names(records: DataFrame) -> DataFrame:
    """``file_name`` and the column ``names`` of each file, made usable like :func:`column_names` does."""
    same = lambda name: F.size(F.filter("cells", lambda other: F.lower(other) == F.lower(name)))
    usable = lambda name, i: F.when(F.trim(name) == "", F.concat(F.lit("_c"), i)).when(same(name) > 1, F.concat(name, i)).otherwise(name)
    return records.filter("is_header").select("file_name", F.transform("cells", usable).alias("names"))


def joint_columns(records: DataFrame) -> list[str]:
    """All column names of the files' headers, each where the first file (by name) that has it places it.

    Names that differ only in case are an error, as a table cannot hold both.
    """
    names = header_names(records).select("file_name", F.posexplode("names").alias("place", "name"))
    first = names.groupBy("name").agg(F.min(F.struct("file_name", "place")).alias("first")).orderBy("first")
    found = [r["name"] for r in first.collect()]
    folded = {name.lower(): name for name in found}
    for name in found:
        if folded[name.lower()] != name:
            raise ValueError(f"the columns {name!r} and {folded[name.lower()]!r} differ only in case")
    return found


def read_by_header(records: DataFrame, schema: T.StructType | None = None, tokens=MISSING_TOKENS) -> CsvRead:
    """Read files whose headers order, lack or add columns differently: a cell belongs to the column of exactly its name.

    A column that a file lacks is null in its rows.  Without ``schema`` the
    columns are those of all files, with types inferred from all cells; with
    one, other columns are left out.  Records with more cells than their own
    file's header are rejected.
    """
    columns = schema.names if schema else joint_columns(records)
    if not columns:
        raise ValueError("no header record found: the input has no non-empty line")
    at = F.array(*[F.array_position("names", name).cast("int") for name in columns])
    headers = header_names(records).select("file_name", F.size("names").alias("width"), at.alias("places"))
    # One short row a file goes to the records: joined by shuffling, a large file would meet in one task.
    placed = records.filter(~F.col("is_header") & F.col("cells").isNotNull()).join(F.broadcast(headers), "file_name")
    cells = F.transform("places", lambda place: F.when(place > 0, F.try_element_at("cells", place)))
    accepted = placed.filter(F.size("cells") <= F.col("width")).select("file_name", "line_no", "is_header", cells.alias("cells"))
    surplus = placed.filter(F.size("cells") > F.col("width")).select("file_name", "line_no", F.size("cells").cast("int").alias("cell_count"), "cells")
    return CsvRead(accepted, schema or inferred_types(accepted, columns, tokens), tuple(tokens), surplus)


def inferred_types(records: DataFrame, columns: Sequence[str], tokens=MISSING_TOKENS) -> T.StructType:
    """The types of known columns, by the rules of :func:`column_types`, in one row of flags."""
    flags = []
    for i in range(len(columns)):
        text = F.trim(missing_to_null(F.get("cells", F.lit(i)), tokens))
        flags += [
            F.bool_and(text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()).alias(f"bigint{i}"),
            F.bool_and(text.rlike(DECIMAL_PATTERN)).alias(f"double{i}"),
            F.bool_and(text.isin(list(TRUE_WORDS + FALSE_WORDS))).alias(f"boolean{i}"),
        ]
    row = records.agg(*flags).first()
    kind = lambda i: "double" if row[f"double{i}"] is None else next((k for k in ("bigint", "double", "boolean") if row[f"{k}{i}"]), "string")
    return T.StructType([T.StructField(name, _TYPES[kind(i)]) for i, name in enumerate(columns)])


def numbered_records(rows: DataFrame) -> DataFrame:
    """Add ``record_no``, from 1 in each ``source_file``, to rows with ``line_no``; no task numbers a whole large file."""
    part = F.floor(F.col("line_no") / 65536)
    rows = rows.withColumn("part", part)
    before = Window.partitionBy("source_file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("source_file", "part").count()
    counts = counts.select("source_file", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("source_file", "part").orderBy("line_no"))
    rows = rows.withColumn("record_no", within).join(counts, ["source_file", "part"])
    return rows.withColumn("record_no", F.col("before") + F.col("record_no")).drop("part", "before")


@dataclass(frozen=True)
class CsvRead:
    """A parsed CSV input: its records and the schema that types them."""

    records: DataFrame
    schema: T.StructType
    tokens: tuple = MISSING_TOKENS
    #: The rejected records with their ``cells``, where ``records`` holds none.
    rejected: DataFrame | None = None

    def rows(self, with_source: bool = False) -> DataFrame:
        return typed_rows(self.records, self.schema, with_source, self.tokens)

    def rejects(self) -> DataFrame:
        return self.rejected_records().drop("cells")

    def rejected_records(self) -> DataFrame:
        return rejected_records(self.records, len(self.schema.fields)) if self.rejected is None else self.rejected

    def write_rejects(self, path: str) -> None:
        """Add the rejected records, with the time, to the Parquet folder ``path``; earlier ones stay."""
        self.rejected_records().withColumn("rejected_at", F.current_timestamp()).write.mode("append").parquet(path)


def parse_csv_lines(
    lines: DataFrame,
    schema: T.StructType | None = None,
    quoted: bool = True,
    tokens=MISSING_TOKENS,
    block_lines: int = DEFAULT_BLOCK_LINES,
    group_blocks: int = DEFAULT_GROUP_BLOCKS,
) -> CsvRead:
    """Parse numbered lines; infer the schema (one extra pass) unless one is given."""
    records = records_from_lines(lines, quoted, block_lines, group_blocks)
    if schema is None:
        schema = infer_schema(records, tokens)
    return CsvRead(records, schema, tuple(tokens))


def read_csv(
    spark,
    path: str,
    schema: T.StructType | None = None,
    quoted: bool = True,
    glob: str = "*.csv",
    tokens=MISSING_TOKENS,
) -> CsvRead:
    """Read every CSV file below ``path``; see the module notes for the rules."""
    from tableprep.sources.lines import read_lines

    return parse_csv_lines(read_lines(spark, path, glob), schema, quoted, tokens)


@contextmanager
def open_records(spark, path: str | Sequence[str], quoted: bool = True, glob: str = "*.csv") -> Iterator[DataFrame]:
    """The records of the CSV files below ``path``, for a job that uses them several times.

    They are kept on the executors until the job ends, so that inference, typed
    rows and rejects share one parse; those lost with an executor are read again.
    """
    from tableprep.sources.lines import read_lines

    records = records_from_lines(read_lines(spark, path, glob), quoted).persist(StorageLevel.DISK_ONLY)
    try:
        yield records
    finally:
        records.unpersist()


@contextmanager
def open_csv(
    spark,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    quoted: bool = True,
    glob: str = "*.csv",
    tokens=MISSING_TOKENS,
    types: Sequence[T.DataType] | None = None,
) -> Iterator[CsvRead]:
    """Read the CSV files below ``path`` once for a job that uses them several times, see :func:`open_records`.

    Types are inferred from all cells unless ``schema``, or ``types`` by position, declares them.
    """
    with open_records(spark, path, quoted, glob) as records:
        if schema is None:
            schema = declared_schema(records, types) if types is not None else infer_schema(records, tokens)
        yield CsvRead(records, schema, tuple(tokens))
