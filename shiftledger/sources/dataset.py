"""Access to the folder of input tables used by every ``(spark, data_dir)`` query."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiftledger.feeds import Feed
from shiftledger.schemas import (
    AUDIT_HISTORY_SCHEMA,
    CLOCK_HISTORY_SCHEMA,
    FISCAL_WEEK_COLUMNS,
    LANDING_FILES_SCHEMA,
    MANAGER_PATHS_SCHEMA,
)
from shiftledger.session import apply_defaults, new_workspace_path
from shiftledger.sources.store import Store


class Dataset:
    """Read-only access to the ``<name>.parquet`` tables in a folder.

    The properties read with an explicit schema. ``history`` and ``export`` infer the schema from the files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = apply_defaults(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def history_path(self, feed: Feed) -> str:
        return self.path(f"{feed.kind}_history")

    def history(self, feed: Feed) -> DataFrame:
        """Read the feed's typed history rows, which may contain duplicates."""
        return self.spark.read.parquet(self.history_path(feed))

    def export(self, feed: Feed) -> DataFrame:
        """Read the feed's incoming rows, with all cell values as strings."""
        return self.spark.read.parquet(self.path(f"{feed.kind}_export"))

    @cached_property
    def audits(self) -> DataFrame:
        source_schema = StructType(
            [
                field
                for field in AUDIT_HISTORY_SCHEMA
                if field.name not in FISCAL_WEEK_COLUMNS
            ]
        )
        return self._read("audit_history", source_schema)

    @cached_property
    def clockings(self) -> DataFrame:
        return self._read("clock_history", CLOCK_HISTORY_SCHEMA)

    @cached_property
    def manager_paths(self) -> DataFrame:
        return self._read("manager_paths", MANAGER_PATHS_SCHEMA)

    @cached_property
    def landing_files(self) -> DataFrame:
        return self._read("landing_files", LANDING_FILES_SCHEMA)

    def new_store(
        self, *feeds: Feed, period: str | None = None, location: str | None = None
    ) -> Store:
        """Create an isolated store seeded with the given feeds' histories, by default under the shared directory."""
        seed_paths = {feed: self.history_path(feed) for feed in feeds}
        return Store(
            self.spark,
            location or new_workspace_path(self.spark, "store"),
            period,
            seed_paths,
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
