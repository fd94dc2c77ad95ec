"""Helpers for starting streaming queries on a store and replaying tables as streams.

Every batch handler is idempotent, which together with Spark's offset log gives exactly-once processing across
restarts. Exports resend rows that are months old and late data must not be dropped, so no stream sets a
watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftledger.session import new_workspace_path, run_concurrently
from shiftledger.sources.staging import HadoopFileSystem
from shiftledger.sources.store import Store

DEFAULT_REPLAY_BATCHES = 3

# A replay batch may be a single file. Small row groups let Spark still split it across all cores.
_REPLAY_ROW_GROUP_BYTES = 2**19


def start_stream(
    store: Store,
    name: str,
    df: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start the named stream or resume it from its checkpoint, calling ``batch_handler`` on each micro-batch.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps running. Otherwise it stops after
    processing all available data.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.foreachBatch(lambda batch_df, _: batch_handler(batch_df))
        .option("checkpointLocation", store.path(f"_streams/{name}"))
        .trigger(**trigger)
        .start()
    )


def replay_as_streams(
    tables: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    order: str = "seq",
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Backfill a stream by splitting each table into batches by ``order`` and resuming the query for each batch.

    ``start_query`` receives one streaming DataFrame per table.
    """
    spark = tables[0].sparkSession
    tables_by_path = {new_workspace_path(spark, "replay"): df for df in tables}
    fs = HadoopFileSystem(spark, next(iter(tables_by_path)))

    def prepare_source(path: str) -> DataFrame:
        df = tables_by_path[path]
        batched_df = df.withColumn("part", _assign_batch_number(df, order, deliveries))
        batched_df.write.option("parquet.block.size", _REPLAY_ROW_GROUP_BYTES).parquet(
            path, partitionBy="part"
        )
        fs.make_folder(f"{path}/inbox")
        return spark.readStream.schema(df.schema).parquet(
            f"{path}/inbox", recursiveFileLookup=True
        )

    streams = run_concurrently(spark, prepare_source, tables_by_path)
    for batch_number in range(deliveries):
        for path in tables_by_path:
            if fs.exists(f"{path}/part={batch_number}"):
                fs.move(f"{path}/part={batch_number}", f"{path}/inbox/{batch_number}")
        start_query(*streams).awaitTermination()


def _assign_batch_number(df: DataFrame, order: str, num_batches: int) -> Column:
    """Return a zero-based batch number based on approximate quantiles of ``order``, which must not be null."""
    quantiles = [index / num_batches for index in range(num_batches)]
    bounds = (
        df.agg(
            F.percentile_approx(order, quantiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    exceeds_bound = [
        F.col(order) > F.lit(bound).cast(df.schema[order].dataType)
        for bound in bounds[1:]
    ]
    return sum((condition.cast("int") for condition in exceeds_bound), F.lit(0))
