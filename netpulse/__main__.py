"""Run one job from the command line.

    python -m netpulse <job> <landing folder> [--output PATH] [--show N]

The job's rows are written as Parquet to ``--output`` when given, else the
first ``--show`` rows are printed.  ``python -m netpulse --list`` names the
jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from . import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="netpulse", description="Run a netpulse job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. health_ranking")
    parser.add_argument("folder", nargs="?", help="landing folder holding the raw tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.folder:
        parser.error("a landing folder is required")
    spark = SparkSession.builder.appName(f"netpulse-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
