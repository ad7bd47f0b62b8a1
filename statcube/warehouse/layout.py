"""Warehouse folder layout and model lookup by name."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.functions.names import MART_PREFIX
from statcube.paths import find_paths
from statcube.quality.suite import RESULT_SCHEMA
from statcube.session import new_scratch_path
from statcube.star.conventions import (
    DIMENSION_PREFIX,
    FACT_PREFIX,
    STAGING_PREFIX,
    fact_view,
)
from statcube.star.dimensions import DIMENSION_SCHEMA, dimension_table
from statcube.star.staging import BUILT, STAGING_SCHEMA, staging_model
from statcube.updates.log import LOG_SCHEMA
from statcube.warehouse.mart_tables import MartTables
from statcube.warehouse.raw_tables import RawTables
from statcube.warehouse.table import KeyedTable, Table
from statcube.warehouse.table_set import find_unused_table_set_folders

_MODEL_SCHEMA = """
    model string, kind string, column_names string, row_count bigint, null_count bigint,
    source_count bigint
"""
_USAGE_SCHEMA = "table_name string, stem string, code string, label string, rows bigint"
_VERSION_SCHEMA = "table_name string, batch string"
_LOAD_REPORT_SCHEMA = """
    run_id string, table_name string, outcome string, download_id bigint, file_size_mb double,
    rows_loaded bigint, run_rows bigint, run_mb double, run_seconds double,
    run_rows_per_second double
"""


class UnknownRelationError(LookupError):
    """Raised when the requested relation does not exist or its name is ambiguous."""


class _DimensionTables(Table):
    """All dimension tables, stored together. Files are sorted by stem to enable data skipping."""

    def _save(self, df: DataFrame, folder: str) -> None:
        df.sortWithinPartitions("stem").write.parquet(folder)


class Warehouse:
    """The tables under `root`, which may be any path that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = RawTables(spark, self.path("raw"))
        self.marts = MartTables(spark, self.path("marts"))
        self.dimensions = _DimensionTables(
            spark, self.path("dimensions"), DIMENSION_SCHEMA
        )
        self.code_usage = self._keyed("code_usage", _USAGE_SCHEMA, "table_name")
        self.staging_models = self._keyed(
            "staging_models", STAGING_SCHEMA, "table_name"
        )
        self.models = self._keyed("models", _MODEL_SCHEMA, "model")
        self.model_test_results = self._keyed(
            "model_test_results", RESULT_SCHEMA, "model"
        )
        self.mart_test_results = self._keyed(
            "mart_test_results", RESULT_SCHEMA, "model"
        )
        self.modelled_versions = self._keyed(
            "modelled_versions", _VERSION_SCHEMA, "table_name"
        )
        self.load_reports = self._keyed("load_reports", _LOAD_REPORT_SCHEMA, "run_id")
        self.log = self._keyed("processed_log", LOG_SCHEMA, "dataset_id")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of a table's folder."""
        return f"{self.root}/{name}"

    def table(self, name: str, schema: str | None = None) -> Table:
        """Return an unkeyed warehouse table, such as a quarantine or report table."""
        return Table(self.spark, self.path(name), schema)

    def relation(self, name: str) -> DataFrame:
        """Read a raw table or model by name, with only the columns it uses."""
        if name.startswith(STAGING_PREFIX):
            built_models = self.staging_models.read().filter(F.col("outcome") == BUILT)
            if model := built_models.filter(F.col("model") == name).head():
                entries = self.raw.index.read().filter(
                    F.col("table_name") == model["table_name"]
                )
                return staging_model(
                    self.raw.stacked(entries), model["columns"], datetime.now(UTC)
                )
        if name.startswith(MART_PREFIX):
            return self._mart("mart_name", name)
        if (
            name.startswith(FACT_PREFIX)
            and self.models.read().filter(F.col("model") == name).head()
        ):
            return fact_view(self.raw_table(name.removeprefix(FACT_PREFIX)))
        if name.startswith(DIMENSION_PREFIX):
            dimension = dimension_table(
                self.dimensions.read(), name.removeprefix(DIMENSION_PREFIX)
            )
            if not dimension.isEmpty():
                return dimension
        return self.raw_table(name)

    def raw_table(self, name: str) -> DataFrame:
        """Read a dataset's raw table. `name` is the lowercase dataset ID."""
        entries = self.raw.index.read().filter(F.col("table_name") == name)
        if entries.isEmpty():
            raise UnknownRelationError(f"{self.root} holds no table named {name!r}")
        return self.raw.stacked(entries)

    def mart(self, topic: str) -> DataFrame:
        """Read a topic's mart, even if its table name collides with another mart's."""
        return self._mart("group_name", topic)

    def preview(self, name: str, limit: int = 100) -> DataFrame:
        """Return up to `limit` rows of the named relation."""
        return self.relation(name).limit(limit)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, which are safe to delete while no job is running."""
        unused = []
        for path in find_paths(self.spark, self.root, "*"):
            if find_paths(self.spark, path, "batches"):
                unused += find_unused_table_set_folders(self.spark, path)
            else:
                unused += Table(self.spark, path).unused_folders()
        return unused

    def _keyed(self, name: str, schema: str, key: str) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, key)

    def _mart(self, column: str, name: str) -> DataFrame:
        entries = self.marts.index.read().filter(F.col(column) == name)
        matches = entries.take(2)
        if not matches:
            raise UnknownRelationError(f"{self.root} holds no mart for {name!r}")
        if len(matches) > 1:
            topics = [entry["group_name"] for entry in matches]
            raise UnknownRelationError(
                f"{name!r} is the mart of several topics, such as {topics}"
            )
        return self.marts.stacked(entries).drop("group_name")
