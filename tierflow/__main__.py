"""Run one job from the command line and store its result.

    python -m tierflow JOB TABLES_DIR [--out PATH] [--format parquet|csv|noop] [--master URL]

``JOB`` is a job of :mod:`tierflow.jobs` (``python -m tierflow --list`` names them all),
``TABLES_DIR`` the folder of raw tables. Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def job_names() -> list[str]:
    from tierflow import jobs

    return sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                  and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tierflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "noop"])
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.tables_dir or args.job not in job_names():
        parser.error("give a job name (see --list) and the folder of raw tables")

    from tierflow import jobs
    from tierflow.session import build_session

    spark: SparkSession = build_session(args.master, f"tierflow-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.format == "noop":
        result.write.format("noop").mode("overwrite").save()
    elif args.out:
        writer = result.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
