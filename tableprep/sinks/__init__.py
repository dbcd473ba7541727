"""Writers: Parquet and CSV folders, and CSV rewritten in place."""

from tableprep.sinks.erase import erase_records

__all__ = ["erase_records"]
