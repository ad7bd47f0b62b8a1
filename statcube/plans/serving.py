"""Queries that serve charts and browsing pages and analyze the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statcube.serving import areas, charts, coverage, pages, values
from statcube.sources.data_folder import DataFolder
from statcube.topics.definitions import parse_topic_definitions, get_topic_datasets


def latest_period_chart(
    spark: SparkSession,
    data_dir: str,
    dataset_id: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Return each dataset's mean per area for `period` (default: latest), in bar chart order."""
    return charts.dataset_charts(DataFolder(spark, data_dir).raw, dataset_id, period)


def topic_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's mean value per period and area, flagging the default display period."""
    data = DataFolder(spark, data_dir)
    topic_datasets_df = get_topic_datasets(data.topic_lines)
    return charts.build_topic_charts(topic_datasets_df, data.raw)


def available_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available chart periods for each dataset, latest first."""
    return charts.get_available_periods(DataFolder(spark, data_dir).raw)


def dataset_search_pages(
    spark: SparkSession,
    data_dir: str,
    term: str = "Care",
    page: int | None = None,
    page_size: int = 20,
) -> DataFrame:
    """Return a paginated list of tracked datasets whose title or ID contains `term`."""
    data = DataFolder(spark, data_dir)
    return pages.search_datasets(data.details, data.listing, term, page, page_size)


def topic_search_pages(
    spark: SparkSession,
    data_dir: str,
    term: str = "Re",
    page: int | None = None,
    page_size: int = 50,
) -> DataFrame:
    """Return a paginated list of topics whose name contains `term`."""
    topics_df = parse_topic_definitions(DataFolder(spark, data_dir).topic_lines)
    return pages.search_topics(topics_df, term, page, page_size)


def topic_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's tracked datasets with their title and processed flag."""
    data = DataFolder(spark, data_dir)
    return pages.get_topic_members(
        get_topic_datasets(data.topic_lines), data.details, data.listing
    )


def dataset_detail_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detail page for every dataset that is tracked or listed in the catalog."""
    data = DataFolder(spark, data_dir)
    return pages.build_dataset_pages(
        data.details, data.catalog_files, data.listing, data.raw
    )


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracked datasets and the loaded health tables."""
    data = DataFolder(spark, data_dir)
    return pages.compute_dashboard_stats(data.details, data.listing)


def table_preview(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return up to `limit` rows per fact table. Use `Warehouse.preview` for one named relation."""
    return pages.get_fact_previews(DataFolder(spark, data_dir).raw, limit)


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up chart means through the reporting area hierarchy."""
    data = DataFolder(spark, data_dir)
    return areas.roll_up_areas(data.raw, data.areas)


def nearest_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's nearest neighbour within the same dataset, for comparison."""
    data = DataFolder(spark, data_dir)
    return areas.find_nearest_areas(data.raw, data.areas)


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of the values per dataset and unit."""
    return values.compute_histograms(DataFolder(spark, data_dir).raw)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate value quantiles per dataset and unit, for chart axes and range checks."""
    return values.compute_quantiles(DataFolder(spark, data_dir).raw)


def sex_gap_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the female, male and total values for each cell."""
    return values.compute_sex_gaps(DataFolder(spark, data_dir).raw)


def series_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each annual series and forecast the next unpublished year."""
    return values.forecast_trends(DataFolder(spark, data_dir).raw)


def daily_load_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loads and rows per calendar day, zero-filling days with no loads."""
    return coverage.count_loads_per_day(DataFolder(spark, data_dir).raw)


def year_coverage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and values per dataset, area and year, zero-filling missing years."""
    return coverage.compute_yearly_coverage(DataFolder(spark, data_dir).raw)
