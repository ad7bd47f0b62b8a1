"""Parquet tables with atomic writes.

Each write goes to a new folder and becomes visible only once a numbered commit file lists it, along
with the other active folders. Readers need only the latest commit file. Nothing is overwritten or
deleted, so an interrupted job leaves the previous snapshot readable and a table can be rewritten
from its own rows. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statcube import paths
from statcube.operators.relations import create_empty_df
from statcube.session import materialize, materialize_and_measure

KEY_BUCKETS = 256


class _Commit(NamedTuple):
    number: int
    tag: str
    folders: list[str]


class Table:
    """A table stored under `path`. If `schema` is given, it reads as empty until first written."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._is_committed(1)

    def has_write(self, tag: str) -> bool:
        """Return whether the latest commit has this tag, e.g. to detect a replayed micro-batch."""
        return self._newest().tag == tag

    def folders(self) -> list[str]:
        """List the folders in the current snapshot, oldest first."""
        return [f"{self.path}/{name}" for name in sorted(set(self._newest().folders))]

    def unused_folders(self) -> list[str]:
        """List the folders left by superseded or uncommitted writes."""
        active = self._newest().folders
        all_folders = paths.find_paths(self.spark, self.path, "[0-9]*-*")
        return sorted(
            folder for folder in all_folders if folder.rpartition("/")[2] not in active
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        folders = self.folders()
        return self._load(folders, self.schema) if folders else self._no_rows()

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Replace the table's contents with `df` and return the written rows."""
        return self._write(df, tag, lambda _, new_folder: [new_folder])

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` and return the written rows."""
        return self._write(df, "", lambda folders, new_folder: [*folders, new_folder])

    def append_new(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append rows whose `key` is not already in the table. Repeating the call is a no-op."""
        if not self.exists():
            return self.append(df)
        key_struct = F.struct(*key).alias("_identity")
        existing_keys = self.read().select(key_struct).distinct()
        df = (
            df.select("*", key_struct)
            .join(existing_keys, "_identity", "anti")
            .drop("_identity")
        )
        df, row_count = materialize_and_measure(df, F.count("*"))
        return self.append(df) if row_count else df

    def _no_rows(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return create_empty_df(self.spark, self.schema)

    def _load(self, folders: list[str], schema: StructType | str | None) -> DataFrame:
        return self.spark.read.load(folders, "parquet", schema)

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _write(
        self,
        df: DataFrame,
        tag: str,
        resolve_folders: Callable[[list[str], str], list[str]],
    ) -> DataFrame:
        """Write `df` to a new folder, then commit `resolve_folders(current_folders, new_folder)`."""
        latest = self._newest()
        new_folder = f"{latest.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        self._save(df, f"{self.path}/{new_folder}")
        commit_json = json.dumps(
            {"tag": tag, "folders": resolve_folders(latest.folders, new_folder)}
        )
        paths.write_text_atomically(
            self.spark, self._commit_file(latest.number + 1), commit_json
        )
        return self._load([f"{self.path}/{new_folder}"], self.schema or df.schema)

    def _newest(self) -> _Commit:
        """Find the latest commit by exponential search, to avoid listing the commit history."""
        upper_bound = 1
        while self._is_committed(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return _Commit(0, "", [])
        next_number = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda n: not self._is_committed(n),
        )
        commit_json = paths.read_text(self.spark, self._commit_file(next_number - 1))
        return _Commit(next_number - 1, **json.loads(commit_json))

    def _is_committed(self, number: int) -> bool:
        return paths.exists(self.spark, self._commit_file(number))

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/_commits/{number:08d}.json"


class KeyedTable(Table):
    """A table hash-bucketed by `key`, so that updates rewrite only the affected buckets.

    Each commit maps every bucket to a folder. Files are sorted by bucket so that Parquet can skip
    unneeded buckets, including those superseded by a later write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        super().__init__(spark, path, schema)
        self.key = key

    def read(self) -> DataFrame:
        return self._read_buckets(range(KEY_BUCKETS))

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        return self._write(df, tag, lambda _, new_folder: [new_folder] * KEY_BUCKETS)

    def append(self, df: DataFrame) -> DataFrame:
        self.update(df, df.unionByName)
        return df

    def upsert(
        self, df: DataFrame, replace_keys: DataFrame | None, tag: str = ""
    ) -> DataFrame:
        """Replace the rows matching `replace_keys`, or all rows if it is None, with `df`.

        `replace_keys` must include the `key` column. Returns the full table after the upsert.
        """
        if replace_keys is None or not self.exists():
            return self.replace(df, tag)
        df = materialize(df)

        def merge_rows(existing_df: DataFrame) -> DataFrame:
            unmatched_df = existing_df.join(replace_keys, replace_keys.columns, "anti")
            return df.unionByName(unmatched_df, allowMissingColumns=True)

        self.update(
            df.select(self.key).union(replace_keys.select(self.key)), merge_rows, tag
        )
        return self.read()

    def update(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        tag: str = "",
    ) -> None:
        """Rewrite the buckets for `keys` by applying `transform`. No-op if `keys` is empty."""
        buckets = set(keys.agg(F.collect_set(self._bucket())).collect()[0][0])
        if not buckets:
            return

        def resolve_folders(folders: list[str], new_folder: str) -> list[str]:
            return [
                new_folder if n in buckets or not folders else folders[n]
                for n in range(KEY_BUCKETS)
            ]

        self._write(
            transform(self._read_buckets(sorted(buckets))), tag, resolve_folders
        )

    def _read_buckets(self, buckets: Sequence[int]) -> DataFrame:
        bucket_folders = self._newest().folders
        if not bucket_folders:
            return self._no_rows()
        folders = [
            f"{self.path}/{name}"
            for name in sorted({bucket_folders[n] for n in buckets})
        ]
        if len(folders) == 1 and len(buckets) == KEY_BUCKETS:
            return self._load(folders, self.schema)
        write_numbers = ", ".join(
            str(_parse_write_number(name)) for name in bucket_folders
        )
        return (
            self._load(folders, f"{self.schema}, _bucket int, _write int")
            .filter(f"_bucket IN ({', '.join(map(str, buckets))})")
            .filter(f"_write = array({write_numbers})[_bucket]")
            .drop("_bucket", "_write")
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        metadata_columns = {
            "_bucket": self._bucket(),
            "_write": F.lit(_parse_write_number(folder)),
        }
        df.withColumns(metadata_columns).sortWithinPartitions("_bucket").write.parquet(
            folder
        )

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key), KEY_BUCKETS)


def _parse_write_number(folder: str) -> int:
    return int(folder.rpartition("/")[2].partition("-")[0])
