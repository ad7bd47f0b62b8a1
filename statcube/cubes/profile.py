"""Profile the dimensions, size and coverage of cubes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.cubes.documents import (
    described_dimensions,
    deduplicate_fields,
    resolve_object_fields,
    parse_documents,
)
from statcube.functions.columns import let
from statcube.functions.numbers import parse_number
from statcube.functions.text import join_sorted
from statcube.functions.variants import is_number, text_at
from statcube.operators.ordering import concat_ordered_by_group, with_row_number

# Dimensions that are classified by their id alone.
KIND_BY_ID = {
    "temporal": ("time", "freq", "period"),
    "geographic": ("geo", "country", "region", "nuts"),
    "unit": ("unit", "measure"),
}
# The subsets of those ids that flag a whole dataset as temporal or geographic.
TEMPORAL_DATASET_IDS = ("time", "freq")
GEOGRAPHIC_DATASET_IDS = ("geo", "country", "region")


def profile_cubes(downloads: DataFrame) -> DataFrame:
    """Profile valid downloads, one per dataset. Each profile has a `dimensions` array."""
    documents = parse_documents(downloads)
    return documents.select("dataset_id", *_document_metadata_columns()).withColumns(
        _dimension_summary_columns()
    )


def explode_dimensions(profiles: DataFrame) -> DataFrame:
    """Return one row per dataset and dimension."""
    return profiles.select("dataset_id", F.inline_outer("dimensions")).filter(
        F.isnotnull("dim_id")
    )


def group_by_signature(profiles: DataFrame) -> DataFrame:
    """Group datasets that have the same set of dimensions (`signature`)."""
    groups = concat_ordered_by_group(
        profiles, "signature", "dataset_id", ["dataset_id"]
    )
    groups_with_id = groups.select("signature", _group_id(), "size", "items")
    return groups_with_id.toDF("signature", "group_id", "dataset_count", "dataset_ids")


def compute_report_totals(profiles: DataFrame) -> DataFrame:
    """Return one row of summary statistics across all datasets."""
    return profiles.agg(
        F.count("*").alias("datasets"),
        F.zeroifnull(F.sum("observations")).alias("total_observations"),
        F.avg("dimension_count").alias("mean_dimensions"),
        F.count_if("has_temporal").alias("temporal_datasets"),
        F.count_if("has_geographic").alias("geographic_datasets"),
    )


def rank_dimensions_by_usage(profiles: DataFrame) -> DataFrame:
    """Rank dimensions by dataset count, taking the label and kind from the lowest `dataset_id`."""
    first_use = F.min_by(F.struct("dim_label", "kind"), "dataset_id")
    grouped = explode_dimensions(profiles).groupBy("dim_id")
    usage_counts = grouped.agg(
        first_use["dim_label"].alias("dim_label"),
        first_use["kind"].alias("kind"),
        F.count("*").alias("dataset_count"),
    )
    return with_row_number(
        usage_counts, [F.desc("dataset_count"), "dim_id"], "rank_no"
    ).select(
        *usage_counts.columns,
        profiles.select(F.count("*")).scalar().alias("total_datasets"),
        F.col("rank_no").cast("int"),
    )


def build_processing_config(profiles: DataFrame) -> DataFrame:
    """Build each dataset's table name, staging model name, column definitions and indexes."""

    def define_column(
        name: Column | str, sql_type: Column | str, description: Column | str
    ) -> Column:
        fields = {"name": name, "type": sql_type, "description": description}
        return F.struct(*(F.lit(value).alias(field) for field, value in fields.items()))

    dimensions = F.transform(
        "dimensions",
        lambda dim: define_column(dim["dim_id"], dim["column_type"], dim["dim_label"]),
    )
    value = define_column(
        "value", "NUMERIC", F.concat(F.lit("Value in "), "value_unit")
    )
    status = define_column("status", "VARCHAR(10)", "Data quality status")
    measures = F.array_compact(
        F.array(value, F.when(F.col("status_codes") != "", status))
    )
    index_columns = F.filter("dimensions", lambda dim: dim["is_indexed"])["dim_id"]
    return profiles.select(
        "dataset_id",
        "label",
        F.lower("dataset_id").alias("table_name"),
        F.concat(F.lit("stg_"), F.lower("dataset_id")).alias("staging_model"),
        _group_id().alias("processing_group"),
        F.concat(dimensions, measures).alias("columns"),
        F.array_prepend(index_columns, "dataset_id").alias("indexes"),
    )


@cache
def _document_metadata_columns() -> tuple[Column, ...]:
    values = F.coalesce(F.map_values(deduplicate_fields("doc.value")), F.array())
    status_labels = resolve_object_fields("doc.extension.status.label")
    return (
        F.coalesce(text_at("doc.label"), F.lit("Unknown Dataset")).alias("label"),
        text_at("doc.source").alias("source"),
        text_at("doc.updated").alias("updated"),
        text_at("doc.extension.version").alias("version"),
        text_at("doc.extension.lang").alias("language"),
        let(described_dimensions(), _profile_dimensions).alias("dimensions"),
        F.size(values).cast("bigint").alias("observations"),
        F.when(F.forall(values, is_number), "numeric")
        .otherwise("mixed")
        .alias("value_type"),
        let(described_dimensions(), _value_unit).alias("value_unit"),
        join_sorted(F.map_keys(status_labels)).alias("status_codes"),
    )


@cache
def _dimension_summary_columns() -> dict[str, Column]:
    ids = F.col("dimensions.dim_id")
    return {
        "dimension_count": F.size("dimensions"),
        "signature": join_sorted(ids),
        "has_temporal": F.arrays_overlap(ids, F.lit(list(TEMPORAL_DATASET_IDS))),
        "has_geographic": F.arrays_overlap(ids, F.lit(list(GEOGRAPHIC_DATASET_IDS))),
        "time_periods": _coverage(KIND_BY_ID["temporal"]),
        "geo_coverage": _coverage(KIND_BY_ID["geographic"]),
    }


def _group_id() -> Column:
    return F.concat(F.lit("group_"), F.md5("signature"))


def _profile_dimensions(described: Column) -> Column:
    """Profile the dimensions that appear in both the document's `id` list and `dimension` map."""

    def build_profile(dim_id: Column, position: Column) -> Column:
        labels = resolve_object_fields(described[dim_id]["category"]["label"])
        return F.struct(
            dim_id.alias("dim_id"),
            position.alias("dim_position"),
            F.col("sizes")[position].alias("dim_size"),
            F.coalesce(text_at(described[dim_id]["label"]), dim_id).alias("dim_label"),
            F.coalesce(F.map_keys(labels), F.array()).alias("codes"),
        )

    all_dims = F.transform("dimension_ids", build_profile)
    defined_dims = F.filter(
        all_dims, lambda dim: F.map_contains_key(described, dim["dim_id"])
    )
    classified_dims = F.transform(
        defined_dims, lambda dim: dim.withField("kind", _classify_dimension(dim))
    )
    return F.transform(classified_dims, _with_column_definition)


def _classify_dimension(dim: Column) -> Column:
    by_id = [F.when(dim["dim_id"].isin(*ids), kind) for kind, ids in KIND_BY_ID.items()]
    all_numeric = F.forall(dim["codes"], lambda code: F.isnotnull(parse_number(code)))
    by_codes = F.when((F.size(dim["codes"]) > 0) & all_numeric, "numeric").otherwise(
        "categorical"
    )
    return F.coalesce(*by_id, by_codes)


def _with_column_definition(dim: Column) -> Column:
    kind = dim["kind"]
    column_type = F.when(kind == "temporal", "DATE").when(kind == "numeric", "NUMERIC")
    return (
        dim.withField("category_count", F.size(dim["codes"]).cast("bigint"))
        .withField("column_type", column_type.otherwise("VARCHAR(50)"))
        .withField("is_indexed", kind.isin("temporal", "geographic"))
    )


def _coverage(dimension_ids: Sequence[str]) -> Column:
    matching_dims = F.filter(
        "dimensions", lambda dim: dim["dim_id"].isin(*dimension_ids)
    )
    return join_sorted(F.flatten(matching_dims["codes"]))


def _value_unit(described: Column) -> Column:
    """Return the first category label of the first unit dimension that has one."""

    def get_labels(dim_id: Column) -> Column:
        raw_labels = F.map_values(described[dim_id]["category"]["label"])
        return F.array_compact(F.transform(raw_labels, lambda label: text_at(label)))

    unit_ids = F.filter(
        "dimension_ids", lambda dim_id: dim_id.isin(*KIND_BY_ID["unit"])
    )
    units = F.flatten(F.array_compact(F.transform(unit_ids, get_labels)))
    return F.coalesce(F.get(units, 0), F.lit("unknown"))
