"""Plain Parquet tables with safe appends and overwrites, even when the new rows are derived from the same table.

Any Parquet reader can read a table's location directly. A small ``_table.json`` sidecar file stores the schema
and the notes, which hold state passed from one job to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shiftledger.functions.columns import quoted
from shiftledger.schemas import DAY, NUMBER
from shiftledger.session import limit_reader_batch_size, get_parallelism
from shiftledger.sources.staging import StagingArea

Days = Collection[date | None]

_METADATA_FILE = "_table.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# High enough that two large table partitions rarely hash to the same task. Spark coalesces small shuffle partitions.
_FOLDER_PARTITIONS = 200
LOADS_PER_COMPACTION = 32
_TRUNCATE_TO_PERIOD = {
    None: lambda day: day,
    "week": lambda day: day - timedelta(days=day.weekday()),
    "month": lambda day: day.replace(day=1),
}


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning by ``column`` or, for a date column, by ``period``: ``"week"`` or ``"month"``.

    Files are sorted by the column, so a read of individual days can still skip the rest of a period. Setting
    ``few_folders`` skips the rebalance, for tables where each task already holds enough rows per partition.
    ``then_by`` lists secondary sort columns, which cluster similar rows together.
    """

    column: str
    period: str | None = None
    few_folders: bool = False
    then_by: tuple[str, ...] = ()

    @property
    def folder(self) -> str:
        """The name of the partition column."""
        return f"{self.column}_{self.period}" if self.period else self.column

    def folders_of(self, days: Days) -> set[date | None]:
        """Return the partition values for the given days."""
        return {day and _TRUNCATE_TO_PERIOD[self.period](day) for day in days}

    def write(
        self,
        rows: DataFrame,
        path: str,
        *outer_partition_cols: str,
        gather: bool = True,
    ) -> None:
        """Write partitioned Parquet, rebalancing so small partitions get one file and large ones span several tasks.

        Rebalancing is a full shuffle. Pass ``gather=False`` if each task already holds rows of only a few partitions.
        """
        if self.period:
            rows = rows.withColumn(self.folder, F.trunc(self.column, self.period))
        partition_cols = [*outer_partition_cols, self.folder]
        num_partitions = max(get_parallelism(rows.sparkSession), _FOLDER_PARTITIONS)
        df = (
            rows.hint("rebalance", num_partitions, *partition_cols)
            if gather and not self.few_folders
            else rows
        )
        sort_cols = [name for name in self.then_by if name in rows.columns]
        df.sortWithinPartitions(*partition_cols, self.column, *sort_cols).write.parquet(
            path, partitionBy=partition_cols
        )


@dataclass(frozen=True)
class TableMetadata:
    """Table metadata that is available without scanning the data."""

    schema: StructType
    notes: Mapping = field(default_factory=dict)
    folder: str | None = None
    rows: int | None = None


class Table:
    """A table that is overwritten in full or by date partition. A missing table reads as empty.

    Args:
        schema: The declared columns. Extra columns are preserved as they arrive.
        layout: How the table is partitioned.
        origin: Parquet data that seeds the table. It is read in place of the table until the first write,
            and is never modified.
        before_publish: Hook called with the table and the operation name once the data is staged. If it raises,
            the write is not published.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        layout: PartitionSpec | None = None,
        *,
        origin: str | None = None,
        before_publish: Callable[[Table, str], None] | None = None,
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.name = self.location.rpartition("/")[2]
        self.layout = layout
        self._declared = schema or StructType()
        self._origin = origin
        self._before_publish = before_publish or (lambda table, operation: None)
        self._staging = StagingArea(spark, self.location)
        self._files = self._staging.files

    def recovered(self) -> Self:
        """Complete any swap interrupted by a killed job and return the table. Writers call this before reading."""
        self._staging.recover()
        return self

    def exists(self) -> bool:
        """Return whether the table has been written or has an origin."""
        return self._origin is not None or self._files.exists(self.location)

    @property
    def notes(self) -> Mapping:
        """The state that the last write recorded for the next job."""
        metadata = self._description()
        return metadata.notes if metadata else {}

    def read(self, days: Days | None = None) -> DataFrame:
        """Read all rows, or only the given days using partition pruning."""
        return (
            self._scan()
            if days is None
            else self._scan(days).filter(build_day_filter(self.layout.column, days))
        )

    def count(self) -> int:
        """Return the row count, avoiding a scan if the last write recorded it."""
        metadata = self._description()
        return (
            metadata.rows
            if metadata and metadata.rows is not None
            else self.read().count()
        )

    def earlier_versions(self) -> list[str]:
        """List the directories left over from previous table versions or failed writes."""
        return self._staging.leftovers()

    def register(self, database: str, name: str | None = None) -> str:
        """Register the table as a view in Spark's session catalog and return its quoted name.

        The view lists the files on every query, so it never returns stale rows. Spark cannot infer a schema without
        files, so the table must be registered again whenever it changes between empty and non-empty.
        """
        df = self.read()
        view = f"{quoted(database)}.{quoted(name or self.name)}"
        if df.inputFiles():
            columns = [
                f"cast({quoted(column)} as {dtype}) as {quoted(column)}"
                for column, dtype in df.dtypes
            ]
            source = f"from parquet.{quoted(self._files.qualified(self.location))}"
        else:
            columns = [
                f"cast(null as {dtype}) as {quoted(column)}"
                for column, dtype in df.dtypes
            ]
            source = "limit 0"
        self.spark.sql(f"create database if not exists {quoted(database)}")
        self.spark.sql(
            f"create or replace view {view} as select {', '.join(columns)} {source}"
        )
        return view

    def ensure(self) -> Table:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._replace("create", self.read(), None, None)
        return self

    def replace(
        self,
        rows: DataFrame,
        notes: Mapping | None = None,
        *,
        flat: bool = False,
        gather: bool = True,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        ``flat`` writes the rows unpartitioned and unsorted, which avoids a shuffle for tables that are always rebuilt.
        ``gather=False`` also avoids the shuffle, here and in the other write methods; see ``PartitionSpec.write``.
        """
        self._replace("replace", rows, notes, None if flat else self.layout, gather)

    def tidy(
        self, rows: DataFrame, notes: Mapping | None = None, *, gather: bool = True
    ) -> None:
        """Rewrite the table with logically equivalent rows, without invalidating derived tables."""
        self.replace(rows, notes, gather=gather or not self._is_laid_out())

    def rewrite_days(
        self,
        days: Days,
        transform: Callable[[DataFrame], DataFrame],
        notes: Mapping | None = None,
        *,
        gather: bool = True,
    ) -> None:
        """Overwrite the partitions containing ``days`` with the result of applying ``transform`` to their rows.

        The output rows must stay within those partitions. No other partition is read or written, except that an
        unpartitioned table is rewritten in full to partition it.
        """
        layout = self.layout
        metadata = self._description()
        if not self._is_laid_out():
            self.replace(transform(self.read()), notes)
            return
        staging_path = self._staging.new_draft()
        self._write(
            transform(self._scan(days)), staging_path, layout, notes, metadata, gather
        )
        # Overwrite partitions that have no remaining rows with an empty directory.
        partition_dirs = {
            f"{layout.folder}={value or _NULL_PARTITION}"
            for value in layout.folders_of(days)
        }
        for name in partition_dirs.difference(self._files.names(staging_path)):
            self._files.make_folder(f"{staging_path}/{name}")
        self._before_publish(self, "rewrite_days")
        self._staging.swap_entries(staging_path)

    def _is_laid_out(self) -> bool:
        metadata = self._description()
        return bool(self.layout and metadata and metadata.folder == self.layout.folder)

    def _replace(
        self,
        operation: str,
        rows: DataFrame,
        notes: Mapping | None,
        layout: PartitionSpec | None,
        gather: bool = True,
    ) -> None:
        staging_path = self._staging.new_draft()
        self._write(rows, staging_path, layout, notes, gather=gather)
        self._before_publish(self, operation)
        self._staging.swap_whole(staging_path)

    def _write(
        self,
        rows: DataFrame,
        path: str,
        layout: PartitionSpec | None,
        notes: Mapping | None,
        existing_metadata: TableMetadata | None = None,
        gather: bool = True,
    ) -> None:
        """Write ``rows`` and the updated table metadata. ``existing_metadata`` describes any retained data."""
        rows, table_schema = self._conformed(
            rows, existing_metadata.schema if existing_metadata else ()
        )
        if layout:
            layout.write(rows, path, gather=gather)
        else:
            rows.write.parquet(path)
        row_count = self._rows_with(path, rows.schema, existing_metadata)
        self._describe(
            path,
            TableMetadata(
                table_schema, notes or {}, layout and layout.folder, row_count
            ),
        )

    def _conformed(
        self, rows: DataFrame, existing_fields: Iterable[StructField]
    ) -> tuple[DataFrame, StructType]:
        """Return ``rows`` in the table's column order and types, and the schema merged with ``existing_fields``."""
        table_schema = _merge_schemas(
            self._declared, StructType(list(existing_fields)), rows.schema
        )
        return (
            rows.to(
                StructType(
                    [column for column in table_schema if column.name in rows.columns]
                )
            ),
            table_schema,
        )

    def _describe(self, path: str, metadata: TableMetadata) -> None:
        self._files.write_json(
            f"{path}/{_METADATA_FILE}",
            vars(metadata) | {"schema": metadata.schema.jsonValue()},
        )

    def _rows_with(
        self,
        path: str,
        read_schema: StructType,
        existing_metadata: TableMetadata | None,
    ) -> int | None:
        """Return the row count to record with a write, or None if this table type does not track one."""
        return None

    def _described_folder(self) -> str:
        return self.location

    def _description(self) -> TableMetadata | None:
        """Read the table metadata. Return None if the table is missing or was written by another tool."""
        path = f"{self._described_folder()}/{_METADATA_FILE}"
        if not self._files.exists(path):
            return None
        raw_metadata = self._files.read_json(path)
        return TableMetadata(
            **raw_metadata | {"schema": StructType.fromJson(raw_metadata["schema"])}
        )

    def _with_folders(self, metadata: TableMetadata) -> StructType:
        """Return the table schema including partition-only columns."""
        table_schema = StructType([*metadata.schema])
        return (
            table_schema
            if metadata.folder in (None, *table_schema.names)
            else table_schema.add(metadata.folder, DAY)
        )

    @cached_property
    def _initial_rows(self) -> DataFrame:
        return (
            self.spark.read.parquet(self._origin)
            if self._origin
            else create_empty_df(self.spark, self._declared)
        )

    def _scan(
        self, days: Days | None = None, folders: Column | None = None
    ) -> DataFrame:
        """Read the partitions that contain ``days`` and match the partition filter ``folders``."""
        metadata = self._description()
        if not metadata:
            return (
                self.spark.read.parquet(self.location)
                if self._files.exists(self.location)
                else self._initial_rows
            )
        df = self.spark.read.schema(self._with_folders(metadata)).parquet(self.location)
        if days is not None and metadata.folder == self.layout.folder:
            df = df.filter(
                build_day_filter(metadata.folder, self.layout.folders_of(days))
            )
        if folders is not None:
            df = df.filter(folders)
        return df.select(*map(quoted, metadata.schema.names))


class WideTable(Table):
    """A table read with a limited batch size, as thousands of consecutive rows may repeat one very large value."""

    def _scan(
        self, days: Days | None = None, folders: Column | None = None
    ) -> DataFrame:
        limit_reader_batch_size(self.spark)
        return super()._scan(days, folders)


class History(Table):
    """A table appended to in numbered loads, each published atomically as a ``load_no=<n>`` partition.

    Columns added by a later load are null in older rows.
    """

    def loads(self) -> range:
        """Return the range of load numbers in the table. An overwrite leaves a single load with a new number."""
        load_numbers = self._load_numbers()
        return range(min(load_numbers, default=1), max(load_numbers, default=0) + 1)

    @property
    def last_load(self) -> int:
        """The latest load number. Externally written rows count as load 0."""
        return self.loads().stop - 1

    def since(self, load_no: int) -> DataFrame:
        """Read the loads after ``load_no``, including any earlier loads that were compacted into them."""
        return (
            self._scan(folders=F.col("load_no") > load_no)
            if self.loads()
            else self.read().limit(0)
        )

    def append(
        self, rows: DataFrame, notes: Mapping | None = None, *, gather: bool = True
    ) -> int:
        """Append ``rows`` as a new load and return the number of rows added."""
        if self.exists() and not self.loads():
            self.tidy(self.read())
        existing_metadata = self._description()
        staging_path = self._staging.new_draft()
        self._write(rows, staging_path, self.layout, notes, existing_metadata, gather)
        self._before_publish(self, "append")
        self._staging.add(staging_path, f"load_no={self.last_load + 1}")
        return self.count() - (existing_metadata.rows if existing_metadata else 0)

    def rewrite_and_append(
        self, rows: DataFrame, is_new: Column, notes: Mapping
    ) -> int:
        """Overwrite the table with ``rows`` in a single write and return the number of new rows.

        Rows matching ``is_new`` form a new load. The rest replace the earlier loads and take the last one's number.
        There is no rebalance: each task's share of a full history is large enough to be written as its own files.
        """
        last_load = self.last_load
        staging_path = self._staging.new_draft()
        rows, table_schema = self._conformed(
            rows,
            (column for column in self.read().schema if column.name in rows.columns),
        )
        numbered_df = rows.withColumn(
            "load_no", F.when(is_new, last_load + 1).otherwise(last_load)
        )
        self.layout.write(numbered_df, staging_path, "load_no", gather=False)
        metadata = TableMetadata(
            table_schema,
            notes,
            self.layout.folder,
            self._rows_with(staging_path, table_schema, None),
        )
        self._describe(f"{staging_path}/load_no={last_load + 1}", metadata)
        self._before_publish(self, "append")
        self._staging.swap_whole(staging_path)
        return self.since(last_load).count()

    def tidy(
        self, rows: DataFrame, notes: Mapping | None = None, *, gather: bool = True
    ) -> None:
        """Compact all loads into one, keeping the latest load number."""
        self._replace_by_load("replace", rows, notes, self.last_load, gather)

    def gather_recent_loads(self, fan_in: int = LOADS_PER_COMPACTION) -> None:
        """Compact recent loads to limit the partition count as a stream appends. Rows, counts and notes are unchanged.

        Compaction is tiered: every ``fan_in``-th load is merged with the loads since the previous such load, and
        likewise for each power of ``fan_in``. The partition count and write amplification grow logarithmically with
        the number of loads. The first load, which holds the bulk of the table, is excluded.
        """
        load_numbers, span = self._load_numbers(), 1
        last_load = max(load_numbers, default=0)
        while last_load and last_load % (span * fan_in) == 0:
            span *= fan_in
        recent_loads = [
            load_no for load_no in load_numbers[1:] if load_no > last_load - span
        ]
        if len(recent_loads) < 2:
            return
        staging_path = self._staging.new_draft()
        recent_df = self.since(recent_loads[0] - 1)
        if self.layout:
            self.layout.write(recent_df, f"{staging_path}/load_no={last_load}")
        else:
            recent_df.hint("rebalance").write.parquet(
                f"{staging_path}/load_no={last_load}"
            )
        self._describe(f"{staging_path}/load_no={last_load}", self._description())
        self._before_publish(self, "gather")
        self._staging.swap_entries(
            staging_path, [f"load_no={load_no}" for load_no in recent_loads[:-1]]
        )

    def _load_numbers(self) -> list[int]:
        name_parts = [
            name.partition("load_no=") for name in self._files.names(self.location)
        ]
        return sorted(int(load_no) for _, separator, load_no in name_parts if separator)

    def _replace(
        self,
        operation: str,
        rows: DataFrame,
        notes: Mapping | None,
        layout: PartitionSpec | None,
        gather: bool = True,
    ) -> None:
        self._replace_by_load(operation, rows, notes, self.last_load + 1, gather)

    def _replace_by_load(
        self,
        operation: str,
        rows: DataFrame,
        notes: Mapping | None,
        load_no: int,
        gather: bool,
    ) -> None:
        staging_path = self._staging.new_draft()
        self._write(
            rows, f"{staging_path}/load_no={load_no}", self.layout, notes, gather=gather
        )
        self._before_publish(self, operation)
        self._staging.swap_whole(staging_path)

    def _rows_with(
        self,
        path: str,
        read_schema: StructType,
        existing_metadata: TableMetadata | None,
    ) -> int:
        """Count from the Parquet footers for an exact total, as counting during the write includes retried tasks."""
        return self.spark.read.schema(read_schema).parquet(path).count() + (
            existing_metadata.rows if existing_metadata else 0
        )

    def _described_folder(self) -> str:
        return f"{self.location}/load_no={self.last_load}"

    def _with_folders(self, metadata: TableMetadata) -> StructType:
        return super()._with_folders(metadata).add("load_no", NUMBER)


def build_day_filter(column: str, days: Days) -> Column:
    """Build a predicate for ``column`` in ``days`` that can be pushed down to prune partitions, row groups and pages."""
    date_literals = ", ".join(sorted(f"date'{day}'" for day in days if day))
    conditions = [
        f"{quoted(column)} in ({date_literals})" if date_literals else "false"
    ]
    if None in days:
        conditions.append(f"{quoted(column)} is null")
    return F.expr(" or ".join(conditions))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return spark.read.schema(schema).parquet().limit(0)


def _merge_schemas(
    declared: StructType, existing: StructType, incoming: StructType
) -> StructType:
    """Merge the existing and incoming schemas, putting declared columns first and preserving established types."""
    present_names = {*existing.names, *incoming.names}
    columns_by_name = {}
    for column in [*declared, *existing, *incoming.toNullable()]:
        columns_by_name.setdefault(column.name, column)
    return StructType(
        [column for name, column in columns_by_name.items() if name in present_names]
    )
