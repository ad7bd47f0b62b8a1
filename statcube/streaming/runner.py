"""Run a micro-batch handler over a stream, with checkpoints stored in the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from statcube.operators.parsing import allow_duplicate_json_keys
from statcube.warehouse import Warehouse


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `handler(batch, batch_tag)` for every uncommitted micro-batch of the stream `name`.

    On restart, Spark can replay the last batch with the same tag, so `handler` must be idempotent.
    Without an `interval` such as "10 minutes", the query processes all available data and stops.
    """
    allow_duplicate_json_keys(warehouse.spark)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(batch, f"{name}_{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.path(f"progress/{name}"))
        .trigger(**trigger)
        .start()
    )
