"""tableprep: ingest, clean and convert tabular files with Spark.

The library reads untidy CSV landing folders (RFC 4180 quoting, missing-cell
tokens, ragged records) into typed DataFrames, converts them to Parquet, fills
gaps, extracts subsets, rewrites datasets in place through a staged copy and
keeps landing folders converted incrementally or as a stream.  Every function
takes and returns Spark DataFrames (or paths), so Catalyst plans the work and
it runs on any cluster size.
"""

__version__ = "0.1.0"
