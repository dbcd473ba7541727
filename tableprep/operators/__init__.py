"""Table operators: fill, filter, map, offset and global aggregates."""

from tableprep.operators.aggregates import row_count, sum_values
from tableprep.operators.offset import skip_rows_by_key, skip_rows_in_file_order

__all__ = [
    "row_count",
    "skip_rows_by_key",
    "skip_rows_in_file_order",
    "sum_values",
]
