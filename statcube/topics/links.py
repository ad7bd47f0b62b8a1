"""Link topics to processing runs and to each other through shared datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.functions.text import join_sorted
from statcube.operators.graphs import connected_components
from statcube.operators.joins import lookup_join
from statcube.session import materialize
from statcube.star.marts import listed_tables


def topics_touched(topics: DataFrame, run_datasets: DataFrame) -> DataFrame:
    """For each `run_id`, find the topics that list one of its datasets and so have stale marts."""
    distinct_ids = F.array_distinct("ids")
    topic_datasets = topics.select(
        "group_name",
        F.size(distinct_ids).cast("bigint").alias("listed_count"),
        distinct_ids.alias("ids"),
    ).select("group_name", "listed_count", F.explode("ids").alias("dataset_id"))
    return (
        lookup_join(
            run_datasets.select("run_id", "dataset_id").distinct(),
            topic_datasets,
            "dataset_id",
        )
        .groupBy("run_id", "group_name")
        .agg(
            F.count("*").alias("touched_count"),
            join_sorted(F.collect_list("dataset_id")).alias("touched_ids"),
            F.max("listed_count").alias("listed_count"),
        )
    )


def topic_families(topic_datasets: DataFrame) -> DataFrame:
    """Group topics into connected components by shared datasets.

    Each component is a `family`, named after its first topic in sort order.
    """
    topic_tables = materialize(listed_tables(topic_datasets).distinct())
    # Link each of a dataset's topics to the first one, to connect them without all pairwise edges.
    owners = topic_tables.groupBy("table_name").agg(F.min("group_name").alias("owner"))
    edges = lookup_join(topic_tables, owners, "table_name")
    components = connected_components(
        edges.select("group_name", "owner").toDF("a", "b")
    )

    topics = materialize(
        edges.groupBy("group_name")
        .agg(F.count_if(F.col("group_name") == F.col("owner")).alias("owned"))
        .join(components.withColumnRenamed("node", "group_name"), "group_name", "left")
        .withColumn("component", F.coalesce("component", "group_name"))
    )
    component_stats = topics.groupBy("component").agg(
        F.min("group_name").alias("family"),
        F.count("*").alias("topic_count"),
        F.sum("owned").alias("dataset_count"),
    )
    return lookup_join(topics, component_stats, "component").drop("component", "owned")
