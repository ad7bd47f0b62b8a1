"""Conformed dimensions in long format, as rows of `stem`, `code` and `name`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.operators.joins import LookupTable
from statcube.star.conventions import unpivot_dimension_codes, get_dimension_stems

DIMENSION_SCHEMA = "stem string, code string, name string"
MEMBER_KEY = ["stem", "code"]


def select_max_label(labelled_codes: DataFrame, *group_by: str) -> DataFrame:
    """Use each code's maximum `label` as its `name`, so that builds are deterministic."""
    # A max over strings forces a sort aggregate, so deduplicate with a hash aggregate first.
    # The count is included in the max, or the optimizer would remove that step.
    label_counts = labelled_codes.groupBy(*group_by, *MEMBER_KEY, "label").count()
    max_label = F.max(F.struct("label", "count"))["label"]
    return label_counts.groupBy(*group_by, *MEMBER_KEY).agg(max_label.alias("name"))


def build_conformed_dimensions(
    raw: DataFrame, stems: Sequence[str] | None = None
) -> DataFrame:
    """Return one row and name per code used in the given stems (default: all dimension stems)."""
    stems = get_dimension_stems(raw.columns) if stems is None else stems
    return select_max_label(unpivot_dimension_codes(raw, stems))


def with_dimension_names(
    facts: DataFrame, dimensions: DataFrame, stems: Sequence[str]
) -> DataFrame:
    """Add `<stem>_name` for each given stem by joining to its dimension on `<stem>_code`."""
    members = LookupTable.of(dimensions)
    for stem in stems:
        dimension = members.narrowed(
            lambda table, stem=stem: dimension_table(table, stem)
        )
        facts = dimension.join(facts, f"{stem}_code", "left").select(
            *facts.columns, f"{stem}_name"
        )
    return facts


def dimension_table(dimensions: DataFrame, stem: str) -> DataFrame:
    """Return a single dimension with the columns `<stem>_code` and `<stem>_name`."""
    members = dimensions.filter(F.col("stem") == stem)
    return members.select("code", "name").toDF(f"{stem}_code", f"{stem}_name")
