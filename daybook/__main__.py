"""Run one job from the command line and write its result as Parquet.

    python -m daybook campaign_daily_totals /data/tables /out/daily
    spark-submit --py-files daybook.zip daybook/__main__.py campaign_daily_totals /data/tables /out/daily
    python -m daybook --list

The job reads ``<tables_dir>/<table>.parquet``; the result goes to ``output`` (which must not
exist yet) unless ``--show`` prints some rows instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from daybook import jobs


def available_jobs() -> dict:
    """Every public ``job(spark, tables_dir)`` function of ``daybook.jobs``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params == [
            "spark",
            "tables_dir",
        ]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="daybook", description="Run one daybook job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        for name, fn in sorted(found.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in found or not args.tables_dir or not (args.output or args.show):
        parser.error("give a job from --list, a tables folder, and an output folder or --show")
    spark = SparkSession.builder.appName(f"daybook-{args.job}").getOrCreate()
    result = found[args.job](spark, args.tables_dir)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
