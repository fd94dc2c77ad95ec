"""Read-only validation of the derived tables against their history tables.

Incremental runs only reprocess data affected by a load. These checks catch changes that such runs cannot
detect, such as files that were lost from storage or edited manually.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.feeds import FEEDS
from shiftledger.operators.changes import find_mismatched_days
from shiftledger.operators.report import detect_skewed_staff_days, join_report
from shiftledger.plans.daily import rebuild_derived
from shiftledger.plans.load import load_exports
from shiftledger.session import materialize, run_concurrently
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.store import Store
from shiftledger.sources.table import Table


def outdated_days(store: Store, lookup: DataFrame) -> DataFrame:
    """Return the days on which a merged table or the report differs from a full rebuild.

    As in a full rebuild, each history table is merged once and the results are joined to build the report.
    """

    def compare_table(table: Table, expected_df: DataFrame) -> DataFrame:
        mismatched_days_df = find_mismatched_days(
            table.read(), expected_df, table.layout.column
        )
        return mismatched_days_df.select(F.lit(table.name).alias("table_name"), "*")

    history_by_feed = {feed: store.history(feed).read() for feed in FEEDS}
    merged_dfs = run_concurrently(
        store.spark, lambda feed: materialize(feed.merge(history_by_feed[feed])), FEEDS
    )
    report_df = join_report(
        *merged_dfs, lookup, detect_skewed_staff_days(*history_by_feed.values())
    )
    return reduce(
        DataFrame.union,
        map(
            compare_table,
            [*map(store.merged, FEEDS), store.report],
            [*merged_dfs, report_df],
        ),
    )


def days_outdated_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both exports into an up-to-date store without merging, then return the days that are now stale."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store(*FEEDS)
    rebuild_derived(store, dataset.manager_paths)
    load_exports(store, {feed: dataset.export(feed) for feed in FEEDS})
    return outdated_days(store, dataset.manager_paths)
