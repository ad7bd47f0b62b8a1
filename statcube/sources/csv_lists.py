"""Read and write CSV files with headers: tracked datasets, topics and typed seed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statcube.operators.ordering import with_row_number
from statcube.sources.tables import SCHEMAS, is_parquet, read_parquet
from statcube.warehouse.table import Table

# Maps each column of the tracked dataset list to its CSV header name.
DETAILS_HEADER = {
    "dataset_id": "ID",
    "label": "Label",
    "created_date": "CreatedDate",
    "update_data_date": "UpdateDataDate",
    "update_structure_date": "UpdateStructureDate",
}
TOPIC_HEADER = ("group_name", "dataset_count", "dataset_ids")

# Follow RFC 4180 instead of Spark's defaults: escape quotes by doubling and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvExport(Table):
    """A table stored as CSV files with a header, for users and downstream tools."""

    def _load(self, folders: list[str], schema: StructType | str | None) -> DataFrame:
        return read_csv(self.spark, folders, schema)

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.save(folder, "csv", **_CSV_OPTIONS)


def build_string_schema(*names: str) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in names)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str | None
) -> DataFrame:
    """Read CSV files, applying `schema` by position. Quoted fields may span multiple lines."""
    return spark.read.csv(paths, schema, multiLine=True, **_CSV_OPTIONS)


def read_details(
    spark: SparkSession, place: str, has_line_numbers: bool = False
) -> DataFrame:
    """Read the tracked dataset list from CSV, a `CsvExport` or a Parquet table.

    If `has_line_numbers` is set, `place` must be a CSV path whose first column is the line number.
    """
    if has_line_numbers:
        return read_csv(spark, place, SCHEMAS["dataset_details"])
    return _read_with_line_numbers(
        spark, place, "dataset_details", build_string_schema(*DETAILS_HEADER)
    )


def read_topic_lines(spark: SparkSession, place: str) -> DataFrame:
    """Read the lines of the topic file from CSV, a `CsvExport` or a Parquet table."""
    return _read_with_line_numbers(
        spark, place, "topic_groups", build_string_schema(*TOPIC_HEADER)
    )


def _read_with_line_numbers(
    spark: SparkSession, place: str, table: str, schema: str
) -> DataFrame:
    """Read Parquet as is, or CSV with a `line_no` ordered by file path and position in the file."""
    if is_parquet(place):
        return read_parquet(spark, place, table)
    lines = read_csv(spark, CsvExport(spark, place).folders() or place, schema)
    # Multiline CSV is not splittable: one task reads each file, so the IDs increase in file order.
    indexed_lines = lines.select(
        "*",
        "_metadata.file_path",
        F.monotonically_increasing_id().alias("place_in_file"),
    )
    numbered_lines = with_row_number(
        indexed_lines, ["file_path", "place_in_file"], "line_no"
    )
    return numbered_lines.select("line_no", *lines.columns)
