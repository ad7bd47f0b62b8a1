"""Test helpers for generating synthetic text and reading and writing corpus tables."""

from __future__ import annotations

import random
from itertools import accumulate, product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
WORDS = [
    "".join(syllables)
    for length in (1, 2, 3)
    for syllables in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(WORDS) + 1)))


def words(seed: object, count: int) -> list[str]:
    """Sample synthetic words from a Zipf distribution to mimic natural language."""
    return random.Random(str(seed)).choices(
        WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=count
    )


def prose(seed: object, count: int = 120) -> str:
    """Generate `count` words of synthetic text in ten-word sentences."""
    tokens = words(seed, count)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = rng.choice(WORDS)
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "Één één\u00a0twee\u2028drie\x1cvier\x85vijf",
    "nul\0inside \0",
    "😀 👩‍👩‍👧 漢字かな。次の文！ İstanbul ǅ",
    "a b c a b c d\na b c a b c d\n\n \n \nend\r\nend",
    "x " * 3_000,
    "y" * 100_000,
    "...!?",
    prose("long", 60_000),
]


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, filling missing fields with null."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_data_folder(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a three-partition documents DataFrame with `doc_id` starting at 0."""
    arrow_table = table("documents", list(enumerate(texts))).select(["doc_id", "text"])
    return spark.createDataFrame(arrow_table).repartition(3)


def make_labels_df(spark: SparkSession, labels: list[int | None]) -> DataFrame:
    """Create a labels DataFrame with `doc_id` starting at 0."""
    arrow_table = table("labels", list(enumerate(labels))).select(["doc_id", "quality"])
    return spark.createDataFrame(arrow_table).toDF("doc_id", "label")


def read_column_by_key(data_dir: str, name: str, value_column: str) -> dict:
    """Read a column into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[value_column].to_pylist()))


def collect_ordered_column(df: DataFrame, name: str) -> list:
    """Collect the values of a column, ordered by `doc_id`."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row["doc_id"])]


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()
