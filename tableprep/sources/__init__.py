"""Readers: numbered text lines, CSV, Parquet and integer ranges."""

from tableprep.sources.csv import (
    MISSING_TOKENS,
    CsvRead,
    column_types,
    infer_schema,
    parse_csv_lines,
    read_csv,
    records_from_lines,
)
from tableprep.sources.lines import read_lines
from tableprep.sources.tables import int_range, read_parquet

__all__ = [
    "MISSING_TOKENS",
    "CsvRead",
    "column_types",
    "infer_schema",
    "int_range",
    "parse_csv_lines",
    "read_csv",
    "read_lines",
    "read_parquet",
    "records_from_lines",
]
