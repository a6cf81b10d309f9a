"""Run a corpus job: ``python -m cohortflow.llm <job> <tables directory> <output directory>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm import jobs
from cohortflow.session import build_session
from cohortflow.storage import cleanup_scratch

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if list(inspect.signature(job).parameters) == ["spark", "folder"]
    and not name.startswith("_")
}


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="cohortflow.llm", description="Run a corpus job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("tables", help="holds one <table>.parquet per table")
        subparser.add_argument("output", help="where the result is written, as Parquet")
    args = parser.parse_args()

    spark = build_session()
    try:
        JOBS[args.job](spark, args.tables).write.parquet(args.output)
    finally:
        cleanup_scratch(spark)
        spark.stop()


if __name__ == "__main__":
    main()
