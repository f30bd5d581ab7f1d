"""Command line: ``python -m alphaloom <job> <data_dir> [--out PATH] [--show N]``.

Runs one job over the landed tables in ``data_dir`` and either writes its
result as Parquet to ``--out`` or prints the first rows.  ``python -m alphaloom
list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans import jobs


def available_jobs() -> dict:
    return {name[:-len("_job")]: fn for name, fn in vars(jobs).items()
            if name.endswith("_job") and callable(fn) and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="alphaloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; jobs: {', '.join(sorted(known))}")
    spark = SparkSession.builder.appName(f"alphaloom-{args.job}").getOrCreate()
    result = known[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
