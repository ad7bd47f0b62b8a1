"""Spark session setup and the shared checkpoint directory that jobs use to truncate lineage."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A processing run or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Tuned for small data in local mode: finer input splits, smaller memory pages, less JVM overhead.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.buffer.pageSize": "4m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults; `spark-submit` sets the master if omitted."""
    builder = SparkSession.builder.appName("statcube").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if _is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out, and then gets a temporary folder. On a cluster
    such a folder would vanish with the executor that holds it.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root:
        if not _is_local(context.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="statcube-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_and_measure(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `df` and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like `materialize`, but write Parquet, which is smaller on disk and allows column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_python_workers(spark: SparkSession) -> None:
    """Make this package importable by UDFs defined after this call, and cap the Arrow batch size.

    Local workers import the package from the same path as the driver. On a cluster, it must be
    installed or passed with `--py-files`. An existing batch size setting is not overridden.
    """
    import_root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])
    # Share the system allocator so that Arrow and NumPy can reuse each other's freed memory.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "2m")


def ensure_parallelism(df: DataFrame, *partition_by: str) -> DataFrame:
    """Repartition a compute-heavy input across all cores if it has too few partitions.

    Compressed inputs can concentrate a lot of work in a few splits. Large inputs already have
    enough splits and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > cores
        else df.repartition(cores, *partition_by)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Waits for all actions to finish before returning or raising the first error in that order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"
