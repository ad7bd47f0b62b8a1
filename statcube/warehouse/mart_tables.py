"""Storage for mart tables, one per topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from statcube.star.packed import MART_PARTS, collect_distinct_stems, unpack
from statcube.warehouse.table_set import TableSet

_ROW_SCHEMA = """
    group_name string, stems string, codes array<string>, value double, source_dataset_code string,
    source_dataset_id string
"""
_INDEX_SCHEMA = """
    group_name string, mart_name string, stems array<string>, dimension_ids array<string>,
    row_count bigint, first_line bigint
"""


class MartTables(TableSet):
    """Packed mart rows, keyed by topic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "group_name", _ROW_SCHEMA, _INDEX_SCHEMA)

    def stacked(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the rows for the given index entries (default: all), with a column per stem."""
        entries = self.index.read() if entries is None else entries
        return with_code_columns(self.rows(entries), collect_distinct_stems(entries))


def with_code_columns(mart_rows: DataFrame, stems: Sequence[str]) -> DataFrame:
    """Unpack mart rows into one code column per stem, with the code columns ordered by name."""
    code_columns = unpack(sorted(stems, key=lambda stem: f"{stem}_code"), MART_PARTS)
    return mart_rows.select("group_name", *code_columns, "value", "source_dataset_code")
