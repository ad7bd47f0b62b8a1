"""Helpers for reading and writing test data directories without Spark."""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from statcube.sources.tables import SCHEMAS, table_path

STEMS = ("freq", "unit", "sex", "age", "cause", "care_type", "geo", "time")
ALL_SCHEMAS = {
    **SCHEMAS,
    "raw_observations": "source_dataset_id string, "
    + "".join(f"{stem}_key string, {stem}_label string, " for stem in STEMS)
    + "linear_index bigint, value double, status_code string, status_label string, "
    + "loaded_at timestamp_ntz",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the schema of table `name`; missing fields are null."""
    fields = [field.split() for field in ALL_SCHEMAS[name].split(",")]
    schema = pa.schema([(field, _ARROW_TYPES[sql_type]) for field, sql_type in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_observation(
    dataset_id: str, value: float | None, day: int = 1, **codes: str
) -> dict:
    """Build a raw observation with the given dimension codes, loaded on `day` of January 2024."""
    row = {"source_dataset_id": dataset_id, "linear_index": 0, "value": value}
    for stem, code in codes.items():
        row |= {f"{stem}_key": code, f"{stem}_label": f"{code} in {dataset_id}"}
    return row | {"loaded_at": datetime(2024, 1, day)}


def download(
    download_id: int, dataset_id: str, body: str | None, day: int = 1
) -> tuple:
    """Build a `cube_files` row fetched on `day` of January 2024."""
    return download_id, dataset_id, "run", None, datetime(2024, 1, day), body


def write_files(
    base_dir: Path, files: dict[str, str], modified_at: datetime | None = None
) -> str:
    """Write UTF-8 files under `base_dir`, optionally setting their modification time (UTC)."""
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
        if modified_at:
            os.utime(
                base_dir / name, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2
            )
    return str(base_dir)


def write_table(path: Path | str, name: str, rows: list[dict | tuple]) -> str:
    """Write rows to a single Parquet file using the schema of table `name`."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)
    return str(path)


def write_data_folder(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every table to `data_dir`; those missing from `tables` are written empty."""
    for name in ALL_SCHEMAS:
        write_table(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement against `data_dir` in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in ALL_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()
