"""Run one job from the command line.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ck \\
        -m screenlytics yearly_best_movies /data/catalog --out /data/out/yearly_best_movies

or ``python -m screenlytics --list``. The job reads ``<directory>/<table>.parquet``;
its result is written as CSV with a header to ``--out``, or the first rows are
shown when no output folder is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from screenlytics import jobs
from screenlytics.sources.sinks import write_csv


def job_names() -> list[str]:
    """Every function of :mod:`screenlytics.jobs` taking (spark, directory)."""
    names = []
    for name in dir(jobs):
        value = getattr(jobs, name)
        if name.startswith("_") or not inspect.isfunction(value):
            continue
        params = list(inspect.signature(value, follow_wrapped=False).parameters)
        if params == ["spark", "directory"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="screenlytics", description="Run a catalog job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("directory", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as CSV to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.directory:
        parser.error(f"unknown job {args.job!r} or missing directory")
    spark = SparkSession.builder.appName(f"screenlytics-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.directory)
    if args.out:
        write_csv(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
