"""Spark session configuration, shared scratch space and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, avoiding a sort, when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The report repeats long values for shared badges, too far apart for the default codec's compression window.
    "spark.sql.parquet.compression.codec": "zstd",
    # These tables compress well, so estimates based on file size alone would make Spark broadcast millions of rows.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Rows are up to 20x larger in memory than on disk, so keep partitions small.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Even a small load touches hundreds of date partitions, which a single task would write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of each expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default codegen cache holds, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. With ``spark-submit``, set ``master`` on the command line instead."""
    builder = SparkSession.builder.appName("shiftledger").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply tuning defaults for settings that are not already configured. None of them affects query results."""
    sc = spark.sparkContext
    defaults = dict(RUNTIME_DEFAULTS)
    if _is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(4 * sc.defaultParallelism)
        defaults["spark.sql.files.openCostInBytes"] = "512k"
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
            sc.defaultParallelism
        )
    _set_conf_if_unset(spark, defaults)
    return spark


def limit_reader_batch_size(spark: SparkSession) -> None:
    """Limit the Parquet batch size so very long values fit in task memory. Spark sets this per session, not per read."""
    _set_conf_if_unset(spark, {"spark.sql.parquet.columnarReaderBatchSize": "256"})


def _set_conf_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shiftledger-"))
    return sc.getCheckpointDir()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *, wide: bool = False) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, so they are computed only once.

    The copy survives executor loss and truncates the lineage. It also gives the planner accurate size
    statistics, whereas a checkpoint would inherit estimates that multiply with every join.
    Set ``wide`` for rows that may repeat very long values, to read them back in small batches.
    """
    spark = rows.sparkSession
    if wide:
        limit_reader_batch_size(spark)
    path = new_workspace_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work that costs more than its input size suggests, allowing for cluster scale-out."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few input files to use all cores. Large scans are returned unchanged."""
    spark = rows.sparkSession
    # Micro-batches do not expose their input files, so fall back to the partition count.
    is_large = (
        len(rows.inputFiles()) or rows.rdd.getNumPartitions()
    ) >= spark.sparkContext.defaultParallelism
    return rows if is_large else rows.repartition(get_parallelism(spark))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on all items concurrently, waiting for every job to finish before raising the first error."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
