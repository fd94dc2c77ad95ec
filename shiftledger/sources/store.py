"""Table definitions for an attendance store."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shiftledger.feeds import FEEDS, Feed
from shiftledger.schemas import REPORT_SCHEMA
from shiftledger.session import apply_defaults
from shiftledger.sources.table import History, PartitionSpec, Table, WideTable

Opened = TypeVar("Opened", bound=Table)


@dataclass(frozen=True)
class Store:
    """Two history tables, their merged tables, the report and auxiliary tables under one root location.

    Attributes:
        period: Partition granularity of the merged tables and the report, and so the smallest unit an update
            rewrites: ``"week"``, ``"month"`` or, by default, a day. Longer periods avoid many tiny files in a small store.
        origins: Path to the external Parquet data that seeds each feed's history.
        before_publish: Pre-publish hook passed to every table.
        read_only: Reject writes and skip recovery of unfinished swaps, which may belong to a running job.
    """

    spark: SparkSession
    location: str
    period: str | None = None
    origins: Mapping[Feed, str] = field(default_factory=dict)
    before_publish: Callable[[Table, str], None] | None = None
    read_only: bool = False

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    def path(self, name: str) -> str:
        """Return the storage path of the named table or model."""
        return f"{self.location.rstrip('/')}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        layout: PartitionSpec | None = None,
    ) -> Table:
        """Open a table that is updated by overwriting rows."""
        return self._open(Table, name, schema, layout)

    def growing_table(
        self,
        name: str,
        schema: StructType | None = None,
        layout: PartitionSpec | None = None,
        origin: str | None = None,
    ) -> History:
        """Open a table that is updated by appending rows."""
        return self._open(History, name, schema, layout, origin=origin)

    def history(self, feed: Feed) -> History:
        """Return the history table, which holds every distinct row the feed has delivered.

        It is partitioned by month rather than day because a load has a few late-arriving rows for each of hundreds of days.
        """
        partition_spec = PartitionSpec(feed.day, "month", then_by=(feed.staff_id,))
        return self.growing_table(
            feed.table, feed.history_schema, partition_spec, self.origins.get(feed)
        )

    def merged(self, feed: Feed) -> Table:
        """Return the table of history merged to one row per staff day or audit group."""
        partition_spec = PartitionSpec(feed.day, self.period, then_by=(feed.staff_id,))
        return self.table(f"{feed.table}_cleaned", feed.merged_schema, partition_spec)

    def deliveries(self, feed: Feed) -> History:
        """Return the table of cleaned rows from traceable loads, with one copy per export that contained the row."""
        return self.growing_table(
            f"{feed.table}_deliveries",
            feed.history_schema,
            PartitionSpec(feed.day, "month"),
        )

    def quarantine(self, feed: Feed) -> History:
        """Return the table of raw rows that could not be loaded as is, with the reason for each."""
        return self.growing_table(f"{feed.table}_quarantine")

    def archive(self, feed: Feed) -> History:
        """Return the table of history rows from closed fiscal years."""
        partition_spec = PartitionSpec("financial_year", few_folders=True)
        return self.growing_table(
            f"archive/{feed.table}", feed.history_schema, partition_spec
        )

    @property
    def report(self) -> Table:
        """The attendance report."""
        return self._open(
            WideTable,
            "joined",
            REPORT_SCHEMA,
            PartitionSpec("work_date", self.period, then_by=("staff_no",)),
        )

    @property
    def refused_files(self) -> History:
        """Landing files rejected as unreadable or for having invalid headers."""
        return self.growing_table("refused_files")

    @property
    def read_files(self) -> History:
        """Landing files already processed by incremental (new files only) runs."""
        return self.growing_table("read_files")

    def core_tables(self) -> list[Table]:
        """Return the five tables maintained by the daily run."""
        return [*map(self.history, FEEDS), *map(self.merged, FEEDS), self.report]

    def gather_recent_loads(self, feed: Feed) -> None:
        """Compact recent loads in the feed's history and quarantine tables to limit the number of folders."""
        for table in (self.history(feed), self.quarantine(feed)):
            table.gather_recent_loads()

    def register(self, database: str) -> list[str]:
        """Register the five core tables in Spark's session catalog as views that always reflect the current data."""
        for table in self.core_tables():
            table.register(database)
        return [f"{database}.{table.name}" for table in self.core_tables()]

    def _open(
        self,
        kind: type[Opened],
        name: str,
        *table_args: StructType | PartitionSpec | None,
        **origin: str | None,
    ) -> Opened:
        before_publish = _reject_write if self.read_only else self.before_publish
        table = kind(
            self.spark,
            self.path(name),
            *table_args,
            **origin,
            before_publish=before_publish,
        )
        return table if self.read_only else table.recovered()


def _reject_write(table: Table, kind: str) -> None:
    raise PermissionError(f"The store of {table.name} was opened for reading only.")
