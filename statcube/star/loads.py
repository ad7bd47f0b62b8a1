"""Select and deduplicate the loads appended to a raw table over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statcube.operators.joins import lookup_join
from statcube.operators.ordering import deduplicate, top_n_per_group
from statcube.star.conventions import LOAD_KEY, key_columns


def get_latest_loads(raw: DataFrame) -> DataFrame:
    """Return the rows of each dataset's latest load."""
    latest_loads = raw.groupBy("source_dataset_id").agg(
        F.max("loaded_at").alias("loaded_at")
    )
    return lookup_join(raw, latest_loads, LOAD_KEY, "semi")


def get_last_two_loads(raw: DataFrame) -> DataFrame:
    """Return the rows of each reloaded dataset's last two loads, with an `is_newest` flag."""
    loads = raw.select(*LOAD_KEY).distinct()
    last_two_loads = (
        top_n_per_group(
            loads, ["source_dataset_id"], [F.desc("loaded_at")], 2, "recency"
        )
        .withColumn("loads", F.count("*").over(Window.partitionBy("source_dataset_id")))
        .filter(F.col("loads") == 2)
        .select(*LOAD_KEY, (F.col("recency") == 1).alias("is_newest"))
    )
    return lookup_join(raw, last_two_loads, LOAD_KEY)


def get_latest_cells(raw: DataFrame) -> DataFrame:
    """Deduplicate by dataset and dimension codes, keeping the most recently loaded row."""
    order_by = [
        F.desc(name) for name in ("loaded_at", "linear_index", "value", "status_code")
    ]
    return deduplicate(
        raw, ["source_dataset_id", *key_columns(raw)], order_by, measure=True
    )
