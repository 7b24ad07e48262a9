"""Run one query by name and store its result as Parquet.

    python -m marketlens QUERY TABLES OUTPUT
    spark-submit --py-files marketlens.zip marketlens/__main__.py QUERY TABLES OUTPUT
    python -m marketlens --list

TABLES is the folder holding ``<table>.parquet`` for the nine tables; OUTPUT
is a new folder for the result.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from marketlens.catalog import all_jobs


def main(argv: list[str] | None = None) -> int:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="marketlens", description="Run a marketplace query.")
    parser.add_argument("query", nargs="?", choices=sorted(jobs))
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.tables and args.output):
        parser.error("QUERY, TABLES and OUTPUT are required")
    spark = SparkSession.builder.appName(f"marketlens {args.query}").getOrCreate()
    jobs[args.query](spark, args.tables).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
