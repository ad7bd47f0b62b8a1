"""Read inputs from a data directory that stores them under standard names."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from statcube.operators.relations import create_empty_df
from statcube.paths import exists, find_paths
from statcube.sources import csv_lists, landing
from statcube.sources.tables import SCHEMAS, is_parquet, read_table, table_path


@dataclass
class DataFolder:
    """The input tables under `path`, each stored as `<name>.parquet`.

    Documents may instead be stored as files in a `<name>` directory, and the dataset and topic
    lists as `<name>.csv`.
    """

    spark: SparkSession
    path: str

    def place(self, name: str) -> str:
        """Resolve the path of an input, preferring its Parquet table."""
        candidate_paths = find_paths(
            self.spark, self.path, f"{{{name},{name}.csv,{name}.parquet}}"
        )
        return max(candidate_paths, default=table_path(self.path, name))

    def table(self, name: str) -> DataFrame:
        """Read an input as stored, without repartitioning it for document parsing."""
        readers = {
            "cube_files": landing.read_downloads,
            "feed_polls": landing.read_polls,
        }
        if name in readers and not is_parquet(input_path := self.place(name)):
            return readers[name](self.spark, input_path)
        return read_table(self.spark, self.path, name)

    @cached_property
    def downloads(self) -> DataFrame:
        """`cube_files`: one cube document per download."""
        return landing.read_downloads(self.spark, self.place("cube_files"))

    @cached_property
    def cells(self) -> DataFrame:
        """`cube_cells`: the separately delivered cells of very large cubes; empty if absent."""
        if not exists(self.spark, table_path(self.path, "cube_cells")):
            return create_empty_df(self.spark, SCHEMAS["cube_cells"])
        return self.table("cube_cells")

    @cached_property
    def catalog_files(self) -> DataFrame:
        """`catalog_files`: the weekly catalog snapshot files."""
        return landing.read_catalog(self.spark, self.place("catalog_files"))

    @cached_property
    def polls(self) -> DataFrame:
        """`feed_polls`: one update feed per poll."""
        return landing.read_polls(self.spark, self.place("feed_polls"))

    @cached_property
    def details(self) -> DataFrame:
        """`dataset_details`: the rows of the tracked dataset list."""
        return csv_lists.read_details(self.spark, self.place("dataset_details"))

    @cached_property
    def topic_lines(self) -> DataFrame:
        """`topic_groups`: the lines of the manually maintained topic file."""
        return csv_lists.read_topic_lines(self.spark, self.place("topic_groups"))

    @cached_property
    def raw(self) -> DataFrame:
        """`raw_observations`: the union of the raw tables from previous loads."""
        return self.table("raw_observations")

    @cached_property
    def log(self) -> DataFrame:
        """`processed_log`: one entry per processed dataset."""
        return self.table("processed_log")

    @cached_property
    def log_writes(self) -> DataFrame:
        """`log_writes`: pending writes to the log."""
        return self.table("log_writes")

    @cached_property
    def listing(self) -> DataFrame:
        """`source_columns`: one row per column of each table in the warehouse."""
        return self.table("source_columns")

    @cached_property
    def dimensions(self) -> DataFrame:
        """`stored_dimensions`: the union of the dimension tables from a previous build."""
        return self.table("stored_dimensions")

    @cached_property
    def areas(self) -> DataFrame:
        """`geo_areas`: the reporting areas with their parent areas and centre coordinates."""
        return self.table("geo_areas")
