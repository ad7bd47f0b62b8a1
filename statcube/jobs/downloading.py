"""Jobs that download the catalog, feeds and cubes from the publisher to a landing directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statcube.functions.text import trimmed
from statcube.functions.times import utc_literal
from statcube.jobs.selection import DatasetIds, only_datasets
from statcube.operators.relations import union_relations
from statcube.session import materialize
from statcube.sources.fetching import Fetcher
from statcube.sources.tables import SCHEMAS, table_path
from statcube.topics.grouping import has_dataset_id

ID_PLACEHOLDER = "{dataset_id}"


def build_dataset_urls(datasets: DataFrame, template: str) -> DataFrame:
    """Return each distinct `dataset_id` with a `url` built by substituting it into `template`."""
    if ID_PLACEHOLDER not in template:
        raise ValueError(f"the address template must hold {ID_PLACEHOLDER}")
    ids = (
        datasets.filter(has_dataset_id())
        .select(trimmed("dataset_id").alias("dataset_id"))
        .distinct()
    )
    # Percent-encode the id so that it cannot alter other parts of the URL.
    encoded_id = F.replace(F.url_encode("dataset_id"), F.lit("+"), F.lit("%20"))
    return ids.withColumn(
        "url", F.replace(F.lit(template), F.lit(ID_PLACEHOLDER), encoded_id)
    )


def download_tracked(
    data_dir: str,
    run_id: str,
    details: DataFrame,
    dataset_url: str,
    catalog_urls: Sequence[str] = (),
    feed_urls: Sequence[str] = (),
    dataset_ids: DatasetIds = None,
    tasks: int = Fetcher.tasks,
    threads_per_task: int = Fetcher.threads_per_task,
) -> DataFrame:
    """Download the catalog, the feeds and the selected tracked datasets to `data_dir`.

    At most `tasks * threads_per_task` concurrent requests are sent to the publisher.
    """
    catalog, feeds = (
        details.sparkSession.createDataFrame(
            list(enumerate(urls, 1)), "file_id bigint, url string"
        )
        for urls in (catalog_urls, feed_urls)
    )
    cubes = only_datasets(build_dataset_urls(details, dataset_url), dataset_ids)
    return download(
        data_dir, run_id, cubes, catalog, feeds, Fetcher(tasks, threads_per_task)
    )


def download(
    data_dir: str,
    run_id: str,
    cubes: DataFrame,
    catalog: DataFrame,
    feeds: DataFrame,
    fetcher: Fetcher = Fetcher(),
) -> DataFrame:
    """Fetch each `url` in `cubes`, `catalog` and `feeds`, and return download stats per `kind`.

    `cubes` also has a `dataset_id` column, and `catalog` a `file_id`. Responses are appended to the
    `cube_files`, `catalog_files` and `feed_polls` tables in `data_dir`. A failed request is
    recorded as a row with a null body and does not abort the other requests.
    """
    requests_by_kind = {
        "cube_files": cubes,
        "catalog_files": catalog,
        "feed_polls": feeds,
    }
    requests = union_relations(
        requests_by_kind, ["url", "dataset_id", "file_id"], source_column="kind"
    )
    fetch_id = F.xxhash64(F.lit(run_id), "url", "fetched_at")
    responses = materialize(fetcher.fetch(requests)).withColumns(
        {
            "download_id": fetch_id,
            "run_id": F.lit(run_id),
            "snapshot_at": utc_literal(datetime.now(UTC)),
            "poll_id": fetch_id,
            "feed_url": F.col("url"),
            "polled_at": F.col("fetched_at"),
        }
    )
    for kind in requests_by_kind:
        columns = StructType.fromDDL(SCHEMAS[kind]).names
        documents = responses.filter(F.col("kind") == kind).select(columns)
        documents.write.mode("append").parquet(table_path(data_dir, kind))
    return responses.groupBy("kind").agg(
        F.count("*").alias("requested"),
        F.count("body").alias("succeeded"),
        F.count("error").alias("failed"),
        F.zeroifnull(F.sum(F.octet_length("body"))).alias("total_bytes"),
    )
