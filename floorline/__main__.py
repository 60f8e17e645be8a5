"""Command line: ``python -m floorline JOB TABLES_ROOT [--rows N] [--output PATH]``.

Runs one job over the Parquet tables in ``TABLES_ROOT`` and shows or writes its result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from floorline.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="floorline", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"floorline-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.root)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
