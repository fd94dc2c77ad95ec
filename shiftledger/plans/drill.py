"""Recovery drill: inject failures into the daily run's critical writes and check that a restart recovers."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.feeds import FEEDS
from shiftledger.operators.report import rename_to_staff_day_keys
from shiftledger.plans.daily import run_daily
from shiftledger.session import new_workspace_path
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.landing import download_exports
from shiftledger.sources.store import Store
from shiftledger.sources.table import Table

log = logging.getLogger(__name__)

# The (table name, write operation) at which each failure is injected.
FAILURE_POINTS = (("clockings", "append"), ("joined", "replace"))


class InjectedFailureError(RuntimeError):
    """Raised by the recovery drill to simulate a failed run."""


def inject_write_failure(store: Store, table_name: str, operation: str) -> Store:
    """Return a copy of the store in which the given write fails after staging its files, before publishing them."""

    def fail_on_target_write(table: Table, current_operation: str) -> None:
        if (table.name, current_operation) == (table_name, operation):
            raise InjectedFailureError(
                f"Stopped during the {operation} of {table_name}."
            )

    return replace(store, before_publish=fail_on_target_write)


def describe_tables(store: Store) -> DataFrame:
    """Return the row count, distinct staff count and work date range of each of the five core tables."""

    def describe(table: Table) -> DataFrame:
        return rename_to_staff_day_keys(table.read()).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("staff_no").alias("staff_count"),
            F.min("work_date").alias("first_day"),
            F.max("work_date").alias("last_day"),
        )

    return reduce(DataFrame.union, map(describe, store.core_tables()))


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the daily run twice, let a third attempt finish, and summarize the resulting tables."""
    data = Dataset(spark, data_dir)
    store = data.new_store(*FEEDS)
    lookup_path = data.path("manager_paths")
    landing = download_exports(data.landing_files, new_workspace_path(spark, "landing"))
    for table_name, operation in FAILURE_POINTS:
        try:
            run_daily(
                inject_write_failure(store, table_name, operation), landing, lookup_path
            )
        except InjectedFailureError as exc:
            log.info("%s", exc)
        else:
            raise RuntimeError(
                f"The run did not stop at the {operation} of {table_name}."
            )
    run_daily(store, landing, lookup_path)
    return describe_tables(store)
