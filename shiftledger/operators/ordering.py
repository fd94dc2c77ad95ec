"""Order-dependent operators that avoid processing a whole table, or a whole skewed group, in a single task.

They range-partition the rows into partitions of roughly equal size, process each one independently, and then
propagate a small per-partition summary to the partitions that follow.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.operators.joins import join_null_safe
from shiftledger.session import materialize

# Larger than the row count of any single file.
SEQ_RANGE_PER_FILE = 2**36

_OFFSETS_SCHEMA = pa.schema({"_slice": pa.int32(), "_offset": pa.int64()})


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    *,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add ``output_col``, the row number ordered by ``order_by`` and partitioned by the ``within`` columns.

    ``order_by`` must have no ties.
    """
    partitioned = _range_partition_rows(df, [*within, *order_by])
    group_keys = ["_slice", *within]
    partition_stats = partitioned.groupBy(*group_keys).agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    if within:
        preceding_window = (
            Window.partitionBy(*within)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        rows_before = F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0))
        offsets = partition_stats.select(
            *group_keys, (rows_before - F.col("_first")).alias("_offset")
        )
    else:
        offsets = F.broadcast(_compute_partition_offsets(partition_stats))
    with_offsets = join_null_safe(partitioned, offsets, group_keys, "inner")
    return with_offsets.withColumn(
        output_col, F.col("_place") + F.col("_offset") + start
    ).drop("_slice", "_place", "_offset")


def _compute_partition_offsets(partition_stats: DataFrame) -> DataFrame:
    """Compute the offsets that convert ``_place`` to zero-based row numbers. Collects one row per shuffle partition."""
    offsets, rows_before = [], 0
    for partition_id, row_count, first_row_id in sorted(partition_stats.collect()):
        offsets.append({"_slice": partition_id, "_offset": rows_before - first_row_id})
        rows_before += row_count
    return partition_stats.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets, _OFFSETS_SCHEMA)
    )


def assign_seq(scan: DataFrame, start: int = 0) -> DataFrame:
    """Assign ``seq`` to a Parquet scan from ``start``, with gaps, ordered by existing ``seq`` or else by file and row."""
    if "seq" in scan.columns:
        return number_rows(scan, ["seq"], "seq", start=start)
    with_metadata = scan.withColumns(
        {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    )
    files = number_rows(
        with_metadata.select("_file").distinct(), ["_file"], "_file_no", start=0
    )
    seq = F.col("_file_no") * SEQ_RANGE_PER_FILE + F.col("_row") + start
    # Safe to broadcast: there is one row per file, and the driver already holds the file listing.
    return (
        with_metadata.join(F.broadcast(files), "_file")
        .withColumn("seq", seq)
        .drop("_file", "_file_no", "_row")
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous``, the last non-null ``value_col`` among the preceding rows with the same non-null keys.

    Equivalent to ``last(value_col, ignorenulls)`` over a window, but a group may span any number of partitions.
    """
    partitioned = _range_partition_rows(df, [*keys, *order_by])

    # Rows are sorted by key, so only the last value in a partition can affect later partitions.
    last_value = F.max_by(F.struct(*keys, value_col), "_place").alias("_closing")
    next_partition_id = F.lead("_slice").over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    boundary_values = (
        partitioned.filter(F.col(value_col).isNotNull())
        .groupBy("_slice")
        .agg(last_value)
        .select("_slice", "_closing.*")
        .select(
            F.struct(*keys).alias("_group"),
            F.col("_slice").alias("_after"),
            next_partition_id.alias("_until"),
            F.col(value_col).alias("_carried"),
        )
    )
    join_condition = [
        F.struct(*keys) == F.col("_group"),
        F.col("_slice") > F.col("_after"),
        F.col("_until").isNull() | (F.col("_slice") <= F.col("_until")),
    ]
    preceding_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.withColumn(
            "_nearby", F.last(value_col, ignorenulls=True).over(preceding_window)
        )
        # At most one row per shuffle partition is broadcast.
        .join(F.broadcast(boundary_values), join_condition, "left").select(
            *df.columns, F.coalesce("_nearby", "_carried").alias("previous")
        )
    )


def _range_partition_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding the partition id ``_slice`` and a row id ``_place``, consecutive per partition.

    Spark samples the data to choose range boundaries, so the result is materialized to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
