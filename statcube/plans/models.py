"""Queries that build, test and read the star schema and the topic marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.functions.names import MART_PREFIX, mart_name
from statcube.jobs import modelling, processing
from statcube.quality.model_tests import mart_results
from statcube.serving.named_models import get_model_periods
from statcube.session import run_concurrently
from statcube.sources.data_folder import DataFolder
from statcube.star import conventions, dimensions, marts
from statcube.star.packed import pack_raw
from statcube.topics.definitions import (
    get_topic_datasets_with_first_line,
    parse_topic_definitions,
    get_topic_datasets,
)
from statcube.warehouse import Warehouse
from statcube.warehouse.mart_tables import with_code_columns


def staging_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a staging model for each raw table in the column listing, or report a skip reason."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.adopt(data.place("raw_observations"))
    return modelling.build_staging_models(warehouse, data.listing)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the dimensions and facts over all raw tables, and list the models."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.adopt(DataFolder(spark, data_dir).place("raw_observations"))
    return modelling.build_star_schema(warehouse)


def topic_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test every topic mart, and return the stored rows of all marts."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.raw.adopt(data.place("raw_observations")),
        lambda: modelling.extend_dimensions(warehouse, data.raw),
    )
    marts_df = modelling.build_marts(warehouse, data.topic_lines)
    # Dimensions unused by any topic's datasets are absent from the marts, so add their columns.
    return with_code_columns(
        marts_df, conventions.get_dimension_stems(data.raw.columns)
    )


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the downloads into a populated warehouse and return each mart's refresh status."""
    data = DataFolder(spark, data_dir)
    warehouse = _build_scratch_warehouse(data)
    return processing.refresh_marts(
        warehouse, data.downloads, data.topic_lines, data.cells
    )


def named_model_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available chart periods for each tracked dataset and topic, looked up by name."""
    data = DataFolder(spark, data_dir)
    datasets_df = data.details.select(
        conventions.table_name("dataset_id").alias("request")
    )
    unprefixed_name = F.substr(mart_name("group_name"), F.lit(len(MART_PREFIX) + 1))
    requests_df = datasets_df.union(
        parse_topic_definitions(data.topic_lines).select(unprefixed_name)
    )
    return get_model_periods(_build_scratch_warehouse(data), requests_df)


def model_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard tests on all facts and stored dimensions, and report failures per test."""
    data = DataFolder(spark, data_dir)
    return modelling.run_model_tests(
        Warehouse.scratch(spark), data.raw, data.dimensions
    )


def mart_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard tests on every topic mart against the stored dimensions."""
    data = DataFolder(spark, data_dir)
    topic_datasets_df = get_topic_datasets(data.topic_lines)
    marts_df = marts.mart_rows(topic_datasets_df, pack_raw(data.raw))
    return mart_results(marts_df, data.dimensions)


def dimension_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing codes to the stored dimensions and return all rows with an `is_new` flag."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    existing_df = warehouse.dimensions.replace(data.dimensions)
    new_df = modelling.extend_dimensions(warehouse, data.raw)
    return existing_df.withColumn("is_new", F.lit(False)).union(
        new_df.withColumn("is_new", F.lit(True))
    )


def conformed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conformed dimensions, with one name per code in the raw tables."""
    return dimensions.build_conformed_dimensions(DataFolder(spark, data_dir).raw)


def staging_view(
    spark: SparkSession, data_dir: str, staged_at: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return the non-empty raw rows with standardized column names and audit columns."""
    return conventions.staging_view(DataFolder(spark, data_dir).raw, staged_at)


def labelled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts enriched with their conformed area, unit and condition names."""
    raw_df = DataFolder(spark, data_dir).raw
    label_stems = ("geo", "unit", "cause")
    code_cols = [
        f"{stem}_code" for stem in conventions.get_dimension_stems(raw_df.columns)
    ]
    facts_df = dimensions.with_dimension_names(
        conventions.fact_view(raw_df),
        dimensions.build_conformed_dimensions(raw_df, label_stems),
        label_stems,
    )
    return facts_df.select(
        "source_dataset_id",
        *code_cols,
        *(f"{stem}_name" for stem in label_stems),
        "value",
    )


def mart_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mart's table name, caption, code columns and size without building it."""
    data = DataFolder(spark, data_dir)
    topic_datasets_df = get_topic_datasets_with_first_line(data.topic_lines)
    return marts.inventory(
        marts.mart_entries(topic_datasets_df, marts.table_summaries(data.raw))
    )


def approx_topic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each mart's distinct series count, to size the mart before building it."""
    data = DataFolder(spark, data_dir)
    topic_datasets_df = get_topic_datasets(data.topic_lines)
    return marts.estimate_series(topic_datasets_df, data.raw)


def _build_scratch_warehouse(data: DataFolder) -> Warehouse:
    """Create a scratch warehouse from the data folder's raw tables and build all models."""
    warehouse = Warehouse.scratch(data.spark)
    warehouse.raw.adopt(data.place("raw_observations"))
    modelling.build_models(warehouse, data.topic_lines)
    return warehouse
