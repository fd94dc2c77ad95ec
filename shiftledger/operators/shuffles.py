"""Repartitioning helpers that reduce shuffle size and limit the number of rows per task."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import quoted
from shiftledger.operators import Transform
from shiftledger.schemas import TEXT

# A merge buffers each row in both a hash table and a sorter. This many rows fit in a small task's memory.
ROWS_PER_TASK = 300_000

_SLICE = "_day_slice"
# Buckets are hash-partitioned, so each task needs several of them for the load to balance.
_SLICES_PER_TASK = 8
_FEWEST_ROWS_PER_SLICE = 10_000
_BETWEEN_CELLS, _NULL_CELL = "chr(31)", "chr(30)"


def with_packed_text(
    rows: DataFrame, transform: Transform, keys: Collection[str] = ()
) -> DataFrame:
    """Pack the string columns other than ``keys`` into one, apply a shuffling ``transform``, then unpack them.

    Each column in a shuffled row adds an offset and padding, which outweigh a short string. Packed rows are equal
    if and only if the originals are. Rows whose packed string could not be split again fall back to an array.
    """
    text_fields = [
        field
        for field in rows.schema
        if field.dataType == TEXT and field.name not in keys
    ]
    if len(text_fields) < 2:
        return transform(rows)
    text_cols = [quoted(field.name) for field in text_fields]
    other_cols = [name for name in map(quoted, rows.columns) if name not in text_cols]
    cols_sql = ", ".join(text_cols)
    coalesced_sql = ", ".join(f"coalesce({name}, {_NULL_CELL})" for name in text_cols)
    concat_sql = f"concat_ws(' ', {cols_sql})"
    has_reserved_char = " or ".join(
        f"contains({concat_sql}, {char})" for char in (_BETWEEN_CELLS, _NULL_CELL)
    )
    can_split = f"is_valid_utf8({concat_sql}) and not ({has_reserved_char})"
    packed = rows.selectExpr(
        "*",
        f"if({can_split}, concat_ws({_BETWEEN_CELLS}, {coalesced_sql}), null) as _packed",
    )
    shuffled = transform(
        packed.selectExpr(
            *other_cols,
            f"if(_packed is null, array({cols_sql}), null) as _cells",
            "_packed",
        )
    )

    columns = {name: F.col(quoted(name)) for name in shuffled.columns}
    for index, field in enumerate(text_fields):
        value = F.expr(
            f"if(_packed is not null and _cells[{index}] = {_NULL_CELL}, null, _cells[{index}])"
        )
        columns[field.name] = value.alias(field.name, metadata=field.metadata)
    unpacked = shuffled.withColumn(
        "_cells", F.expr(f"coalesce(_cells, split(_packed, {_BETWEEN_CELLS}))")
    )
    return unpacked.select(*(columns[name] for name in rows.columns if name in columns))


def repartition_by_range(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Range-partition by ``keys``, using more than the configured shuffle partitions if ``size`` rows require it."""
    required_partitions = size // ROWS_PER_TASK + 1
    partition_args = (
        [required_partitions]
        if required_partitions
        > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        else []
    )
    return with_packed_text(
        rows,
        lambda packed: packed.repartitionByRange(*partition_args, *map(quoted, keys)),
        keys,
    )


class DayRangePartitioner:
    """Co-partition tables into day-range buckets of similar size, so a staff day has the same bucket in every table.

    Tables shuffled by the same partitioner can be merged, joined and written by day without another shuffle, as
    long as each step also groups by their ``get_partition_columns``. A large day is split across buckets by staff id.

    Args:
        days: The work day of every row across all tables. Only one count per calendar day is collected.
    """

    def __init__(self, days: DataFrame) -> None:
        day_counts = dict(
            sorted(
                days.groupBy(F.expr(_epoch_day_sql(*days.columns)))
                .count()
                .dropna()
                .collect()
            )
        )
        total_rows = sum(day_counts.values())
        offsets = accumulate(day_counts.values(), initial=0)
        self._tasks = max(
            days.sparkSession.sparkContext.defaultParallelism,
            total_rows // ROWS_PER_TASK + 1,
        )
        self._rows_per_slice = max(
            total_rows // (self._tasks * _SLICES_PER_TASK), _FEWEST_ROWS_PER_SLICE
        )
        self._spans = ", ".join(
            f"{day}, array({offset}L, {day_counts[day]}L)"
            for day, offset in zip(day_counts, offsets)
        )

    def gather(self, rows: DataFrame, staff_id: str, day: str) -> DataFrame:
        """Repartition ``rows`` by bucket, keeping the bucket id as an extra column."""
        span = F.expr(
            f"try_element_at(map({self._spans or '0, array(0L, 1L)'}), {_epoch_day_sql(day)})"
        )
        position_sql = f"_span[0] + pmod(xxhash64({quoted(staff_id)}), _span[1])"
        bucketed = rows.withColumn("_span", span).withColumn(
            _SLICE, F.expr(f"({position_sql}) div {self._rows_per_slice}")
        )
        return with_packed_text(
            bucketed.drop("_span"),
            lambda packed: packed.repartition(self._tasks, _SLICE),
        )


def get_partition_columns(rows: DataFrame) -> list[str]:
    """Return the bucket column added by ``DayRangePartitioner``, or an empty list if it is absent."""
    return [name for name in rows.columns if name == _SLICE]


def _epoch_day_sql(day: str) -> str:
    return f"unix_date(try_cast({quoted(day)} as date))"
