"""Command line: ``python -m tableprep JOB ARGS`` (or this file given to ``spark-submit``).

Jobs:
  csv-to-parquet SRC DST            convert a CSV folder to typed Parquet
  body-csv-to-parquet SRC DST       the same for unquoted files, stored in file order
  clean-to-parquet SRC DST          convert with every missing cell zero-filled
  merge-by-header SRC DST           convert files with different headers, matching columns by name
  clean-csv PATH                    zero-fill a CSV folder or file in place
  filter-csv SRC DST [--column C] [--value V]
                                    export the rows whose column equals the value
  clean-and-filter SRC DST [--column C] [--value V]
                                    clean in place, then export the matching rows
  export-by-value SRC DST [--column C]
                                    one CSV folder per value of the column
  erase-records COLUMN NUMBERS FILE...
                                    remove the records with these numbers (comma-separated) in place
  count-csv-rows PATH               count the records of unquoted CSV files
  convert-and-skip SRC DST [--rows N]
                                    convert unquoted files, read back without the first N rows
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tableprep.plans import jobs
from tableprep.sinks import erase_records


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tableprep", description="Ingest, clean and convert tables with Spark.")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("csv-to-parquet", "body-csv-to-parquet", "clean-to-parquet", "merge-by-header"):
        p = sub.add_parser(name)
        p.add_argument("src")
        p.add_argument("dst")
    sub.add_parser("clean-csv").add_argument("path")
    for name in ("filter-csv", "clean-and-filter"):
        p = sub.add_parser(name)
        p.add_argument("src")
        p.add_argument("dst")
        p.add_argument("--column", default="Department")
        p.add_argument("--value", default="Engineering")
    p = sub.add_parser("export-by-value")
    p.add_argument("src")
    p.add_argument("dst")
    p.add_argument("--column", default="Department")
    p = sub.add_parser("erase-records")
    p.add_argument("column")
    p.add_argument("numbers", type=lambda text: [int(number) for number in text.split(",")])
    p.add_argument("files", nargs="+")
    sub.add_parser("count-csv-rows").add_argument("path")
    p = sub.add_parser("convert-and-skip")
    p.add_argument("src")
    p.add_argument("dst")
    p.add_argument("--rows", type=int, default=10)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tableprep {args.job}").getOrCreate()
    if args.job == "csv-to-parquet":
        jobs.csv_to_parquet(spark, args.src, args.dst)
    elif args.job == "body-csv-to-parquet":
        jobs.body_csv_to_parquet(spark, args.src, args.dst)
    elif args.job == "clean-to-parquet":
        jobs.clean_to_parquet(spark, args.src, args.dst)
    elif args.job == "merge-by-header":
        jobs.merge_by_header(spark, args.src, args.dst)
    elif args.job == "clean-csv":
        jobs.clean_csv(spark, args.path)
    elif args.job == "filter-csv":
        jobs.filter_csv(spark, args.src, args.dst, args.column, args.value)
    elif args.job == "clean-and-filter":
        jobs.clean_and_filter(spark, args.src, args.dst, args.column, args.value)
    elif args.job == "export-by-value":
        jobs.export_by_value(spark, args.src, args.dst, args.column).show(truncate=False)
    elif args.job == "erase-records":
        erase_records(spark, args.files, args.column, lambda number: number.isin(args.numbers)).show(len(args.files), truncate=False)
    elif args.job == "count-csv-rows":
        jobs.count_csv_rows(spark, args.path)
    elif args.job == "convert-and-skip":
        jobs.convert_and_skip(spark, args.src, args.dst, args.rows).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
