"""Command-line interface: `python -m statcube <command> --option value ...`.

Each command is a library function whose parameters become CLI options. `OPTIONS` defines those
options and how their paths are opened as warehouses and DataFrames.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from statcube.jobs import (
    documenting,
    downloading,
    exporting,
    lists,
    loading,
    measuring,
    modelling,
    monitoring,
    processing,
)
from statcube.plans.registry import QUERIES, run_query
from statcube.serving import charts, named_models, pages
from statcube.session import build_session
from statcube.sources import csv_lists, landing
from statcube.sources.database import Database
from statcube.sources.tables import is_parquet, read_parquet, stream_parquet
from statcube.streaming import feeds, loads
from statcube.topics.definitions import parse_topic_definitions
from statcube.warehouse import UnknownRelationError, Warehouse

Opener = Callable[[SparkSession, str], Any]


@dataclass(frozen=True)
class Option:
    """A CLI option, with optional functions to open its value for batch and streaming commands."""

    help: str
    open: Opener | None = None
    open_stream: Opener | None = None
    type: type = str
    nargs: str | None = None
    choices: Sequence[str] | None = None


def _make_table_opener(
    name: str, warehouse_reader: Callable[[Warehouse], DataFrame] | None = None
) -> Opener:
    """Build a Parquet table opener that uses `warehouse_reader`, if given, for other paths."""

    def open_table(spark: SparkSession, path: str) -> DataFrame:
        if warehouse_reader and not is_parquet(path):
            return warehouse_reader(Warehouse(spark, path))
        return read_parquet(spark, path, name)

    return open_table


def _read_topics(spark: SparkSession, path: str) -> DataFrame:
    return parse_topic_definitions(csv_lists.read_topic_lines(spark, path))


OPTIONS = {
    "warehouse": Option("the warehouse folder", Warehouse),
    "report_to": Option("another warehouse folder, for the report", Warehouse),
    "database": Option("a JDBC URL", Database),
    "downloads": Option(
        "a folder of cube documents, or a .parquet table of them",
        landing.read_downloads,
        landing.stream_downloads,
    ),
    "sizes": Option("as --downloads of other commands", landing.read_download_sizes),
    "polls": Option(
        "a folder of feeds in XML, or a .parquet table of them",
        landing.read_polls,
        landing.stream_polls,
    ),
    "catalog_files": Option(
        "a folder of catalog JSON, or a .parquet table", landing.read_catalog
    ),
    "details": Option("the CSV list of tracked datasets", csv_lists.read_details),
    "topic_lines": Option("the CSV topic file", csv_lists.read_topic_lines),
    "topics": Option("the CSV topic file", _read_topics),
    "cells": Option(
        "the Parquet table of separately delivered cells",
        _make_table_opener("cube_cells"),
    ),
    "entries": Option(
        "a Parquet table of log entries", _make_table_opener("processed_log")
    ),
    "writes": Option(
        "the Parquet table of queued log writes",
        _make_table_opener("log_writes"),
        partial(stream_parquet, name="log_writes"),
    ),
    "raw": Option(
        "a .parquet table of stacked raw rows, or a warehouse folder",
        _make_table_opener(
            "raw_observations", lambda warehouse: warehouse.raw.stacked()
        ),
        partial(stream_parquet, name="raw_observations"),
    ),
    "dimensions": Option(
        "a .parquet table of stacked dimensions, or a warehouse folder",
        _make_table_opener(
            "stored_dimensions", lambda warehouse: warehouse.dimensions.read()
        ),
    ),
    "listing": Option(
        "a .parquet column listing, or a warehouse folder",
        _make_table_opener(
            "source_columns", lambda warehouse: warehouse.raw.column_listing()
        ),
    ),
    "path": Option("a Parquet table of stacked raw rows"),
    "data_dir": Option("the data folder"),
    "query": Option("the name of the query", choices=sorted(QUERIES)),
    "run_id": Option("the name of this run"),
    "dataset_ids": Option("only these datasets", nargs="+"),
    "dataset_id": Option("only this dataset"),
    "dataset_url": Option(
        f"the address of a cube, with {downloading.ID_PLACEHOLDER} in it"
    ),
    "catalog_urls": Option("the addresses of the catalog's files", nargs="+"),
    "feed_urls": Option("the addresses of the update feeds", nargs="+"),
    "tables": Option("only these tables", nargs="+"),
    "pattern": Option("only tables whose name is like this"),
    "name": Option("the name of a raw table or model; for a chart, without its prefix"),
    "keyword": Option("what an id must contain"),
    "period": Option("this period instead of the newest"),
    "term": Option("the text to search for"),
    "page": Option("only this page", type=int),
    "page_size": Option("rows per page", type=int),
    "limit": Option("at most this many", type=int),
    "tasks": Option("how many tasks fetch at a time", type=int),
    "threads_per_task": Option("how many requests each task makes at a time", type=int),
    "full_refresh": Option("build anew instead of appending", type=bool),
    "interval": Option("keep running, with a batch this often, such as '10 minutes'"),
}

BATCH_COMMANDS: dict[str, Callable[..., Any]] = {
    "download": downloading.download_tracked,
    "size-downloads": measuring.size_downloads,
    "refresh-catalog": lists.refresh_catalog,
    "export-catalog": lists.export_filtered_catalog,
    "load-details": lists.load_typed_details,
    "group-topics": lists.write_topic_file,
    "topics-from-catalog": lists.topics_from_catalog,
    "validate": loading.validate_downloads,
    "profile": documenting.profile_downloads,
    "measure-load": measuring.measure_load,
    "load-cubes": loading.load_cubes,
    "load-and-report": measuring.load_and_report,
    "quarantine-cells": loading.quarantine_dropped_cells,
    "load-cells": loading.load_delivered_cells,
    "adopt-raw": loading.adopt_raw_tables,
    "merge": loading.merge_downloads,
    "document": documenting.document_sources,
    "build-staging": modelling.build_staging_models,
    "build-star": modelling.build_star_schema,
    "extend-dimensions": modelling.extend_dimensions,
    "build-marts": modelling.build_marts,
    "build-models": modelling.build_models,
    "refresh-marts": processing.refresh_marts,
    "list-marts": modelling.list_marts,
    "test-models": modelling.run_model_tests,
    "process": processing.process,
    "import-log": processing.import_log,
    "apply-log-writes": processing.apply_log_writes,
    "poll": monitoring.poll_feeds,
    "refresh-announced": monitoring.refresh_announced,
    "export-cubes": exporting.export_cubes,
    "to-database": exporting.copy_to_database,
    "from-database": exporting.copy_from_database,
    "preview": Warehouse.preview,
    "unused-folders": Warehouse.unused_folders,
    "chart": charts.dataset_charts,
    "chart-model": named_models.named_chart,
    "search-datasets": pages.search_datasets,
    "search-topics": pages.search_topics,
    "query": run_query,
}
STREAM_COMMANDS: dict[str, Callable[..., StreamingQuery]] = {
    "stream-cubes": loads.land_cubes,
    "stream-log": loads.upsert_log,
    "stream-dimensions": loads.append_dimensions,
    "stream-charts": loads.refresh_charts,
    "stream-monitor": feeds.monitor_feeds,
    "stream-activity": feeds.count_feed_activity,
}
COMMANDS = BATCH_COMMANDS | STREAM_COMMANDS


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command, using each function's docstring as help."""
    parser = argparse.ArgumentParser(prog="statcube")
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )
    parser.add_argument(
        "--show", type=int, default=100, help="how many result rows to print"
    )
    parser.add_argument(
        "--save", help="a new folder to write the whole result to, as Parquet"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, function in COMMANDS.items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            command, help=doc.splitlines()[0], description=doc
        )
        for name, parameter in _get_option_parameters(function).items():
            option = OPTIONS[name]
            value_kwargs = {
                "type": option.type,
                "nargs": option.nargs,
                "choices": option.choices,
            }
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                help=option.help,
                required=parameter.default is parameter.empty,
                **({"action": "store_true"} if option.type is bool else value_kwargs),
            )
            if name == "downloads":
                subparser.add_argument(
                    "--files", default="*.json", help="which files to read"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then save or print its result, or wait for its streaming query to end."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        result = _run_command(spark, args)
    except UnknownRelationError as error:
        raise SystemExit(f"statcube: {error}") from None
    if isinstance(result, loading.LoadResult):
        result = result.rows
    elif isinstance(result, named_models.Chart):
        print(
            f"{result.table_type} {result.model} in {result.period}; periods:",
            *result.periods,
        )
        result = result.bars
    if isinstance(result, DataFrame) and args.save:
        result.write.parquet(args.save)
    elif isinstance(result, DataFrame):
        result.show(args.show)
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result:
        print(*result, sep="\n")


def _run_command(spark: SparkSession, args: argparse.Namespace) -> Any:
    function, kwargs = COMMANDS[args.command], {}
    for name, parameter in _get_option_parameters(function).items():
        option, value = OPTIONS[name], getattr(args, name)
        use_streaming = option.open_stream and args.command in STREAM_COMMANDS
        opener = option.open_stream if use_streaming else option.open
        if name == "downloads":
            opener = partial(opener, pattern=args.files)
        if value is not None:
            kwargs[parameter.name] = opener(spark, value) if opener else value
    return function(**kwargs)


def _get_option_parameters(
    function: Callable[..., Any],
) -> dict[str, inspect.Parameter]:
    """Return the function's parameters that map to CLI options, keyed by option name."""
    parameters = inspect.signature(function).parameters.values()
    parameters_by_name = {
        "warehouse" if p.name == "self" else p.name: p for p in parameters
    }
    return {
        name: parameter
        for name, parameter in parameters_by_name.items()
        if name in OPTIONS
    }
