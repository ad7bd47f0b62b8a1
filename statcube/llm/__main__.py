"""CLI entry point: `python -m statcube.llm <job> <data folder> [--save <folder>]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from statcube.llm import queries
from statcube.session import build_session

JOBS = {
    name.replace("_", "-"): function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a data directory, and save or print its result."""
    parser = argparse.ArgumentParser(prog="statcube.llm", description=queries.__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data", help="folder with documents, labels, benchmark and pages"
    )
    parser.add_argument(
        "--save", help="a new folder to write the whole result to, as Parquet"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result = JOBS[args.job](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
