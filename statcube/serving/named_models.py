"""Chart lookup by name: resolve a name to a mart or fact table and list its available periods."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statcube.functions.names import MART_PREFIX
from statcube.operators.joins import lookup_join
from statcube.operators.ordering import deduplicate
from statcube.serving.charts import dataset_charts
from statcube.session import materialize
from statcube.star.conventions import FACT_PREFIX, fact_name
from statcube.star.packed import MART_PARTS, unpack
from statcube.warehouse import UnknownRelationError, Warehouse


class InvalidNameError(UnknownRelationError):
    """Raised when a chart is requested with an invalid model name."""


class NoPeriodsError(UnknownRelationError):
    """Raised when a chart is requested for a model that has no periods."""


_ERRORS = {
    "invalid_name": (
        InvalidNameError,
        "{request!r} may hold only letters, numbers and '_'",
    ),
    "not_found": (UnknownRelationError, "there is no mart or fact for {request!r}"),
    "no_periods": (NoPeriodsError, "{model} has no periods to chart"),
}


class Chart(NamedTuple):
    """A model's bar chart data for one period. `periods` lists those available, latest first."""

    model: str
    table_type: str
    periods: list[str]
    period: str
    bars: DataFrame


def get_model_periods(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Resolve each distinct `request` to a mart, falling back to a fact, and list its periods.

    A request with no periods yields a single row with the reason in `outcome`. If several marts
    share a name, it resolves to the one whose topic was added to the topic file last.
    """
    resolved = _resolve_models(warehouse, requests)
    return _build_period_results(resolved, _read_data_points(warehouse, resolved))


def named_chart(warehouse: Warehouse, name: str, period: str | None = None) -> Chart:
    """Build the chart for a named mart, falling back to a fact; `period` defaults to the latest."""
    resolved = _resolve_models(
        warehouse, warehouse.spark.range(1).select(F.lit(name).alias("request"))
    )
    points = _read_data_points(warehouse, resolved)
    period_rows = _build_period_results(resolved, points).orderBy("period_no").collect()
    if period_rows[0].outcome in _ERRORS:
        error_class, message = _ERRORS[period_rows[0].outcome]
        raise error_class(message.format(**period_rows[0].asDict()))
    periods = [row.time_code for row in period_rows]
    selected_period = periods[0] if period is None else period
    bars = dataset_charts(
        points.withColumnRenamed("model", "source_dataset_id"), period=selected_period
    )
    bars = bars.drop("source_dataset_id")
    return Chart(
        period_rows[0].model, period_rows[0].table_type, periods, selected_period, bars
    )


def _resolve_models(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Add `is_valid`, `model`, `table_type` and (for marts) `group_name` to distinct requests."""
    latest_first = [F.desc("first_line"), "group_name"]
    marts = deduplicate(warehouse.marts.index.read(), ["mart_name"], latest_first)
    facts = (
        warehouse.models.read()
        .filter("kind = 'fact'")
        .select(F.col("model").alias("fact"))
    )
    is_valid = ~F.col("request").rlike(r"[^\p{L}\p{N}_]")
    mart_key, fact_key = (
        F.concat(F.lit(prefix), "request") for prefix in (MART_PREFIX, FACT_PREFIX)
    )
    table_type = F.when(F.isnotnull("mart_name"), "mart").when(
        F.isnotnull("fact"), "fact"
    )
    return materialize(
        requests.select("request")
        .dropna()
        .distinct()
        .join(marts, mart_key == F.col("mart_name"), "left")
        .join(facts, is_valid & (fact_key == F.col("fact")), "left")
        .select(
            "request",
            is_valid.alias("is_valid"),
            F.coalesce("mart_name", "fact").alias("model"),
            table_type.alias("table_type"),
            "group_name",
        )
    )


def _read_data_points(warehouse: Warehouse, resolved: DataFrame) -> DataFrame:
    """Read `time_code`, `geo_code` and `value` for every row of each resolved `model`."""
    topics = resolved.filter("table_type = 'mart'").select("group_name", "model")
    tables = resolved.filter("table_type = 'fact'").select(
        F.col("request").alias("table_name")
    )
    marts = warehouse.marts.rows(
        warehouse.marts.index.read().join(topics, "group_name", "semi")
    )
    facts = warehouse.raw.packed(warehouse.raw.entries(tables)).withColumn(
        "model", fact_name()
    )
    point_columns = (*unpack(("time", "geo"), MART_PARTS), "value")
    mart_points = lookup_join(
        marts.select("group_name", *point_columns), topics, "group_name"
    )
    return facts.select("model", *point_columns).unionByName(
        mart_points.drop("group_name")
    )


def _build_period_results(resolved: DataFrame, points: DataFrame) -> DataFrame:
    latest_first = Window.partitionBy("model").orderBy(F.desc("time_code"))
    periods = points.select("model", "time_code").dropna().distinct()
    periods = periods.withColumn("period_no", F.row_number().over(latest_first))
    outcome = (
        F.when(~F.col("is_valid"), "invalid_name")
        .when(F.isnull("model"), "not_found")
        .when(F.isnull("time_code"), "no_periods")
        .otherwise("ok")
    )
    # Exclude unresolved requests from the join to avoid skew on the null `model` key.
    matched = resolved.filter(F.isnotnull("model")).join(periods, "model", "left")
    return matched.unionByName(
        resolved.filter(F.isnull("model")), allowMissingColumns=True
    ).select(
        "request",
        outcome.alias("outcome"),
        "model",
        "table_type",
        "time_code",
        "period_no",
    )
