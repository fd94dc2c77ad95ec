"""Register the store's tables in the Spark session catalog and build their data dictionary."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.feeds import FEEDS, Feed
from shiftledger.functions.columns import quoted
from shiftledger.operators.report import detect_skewed_staff_days, join_report
from shiftledger.plans.history import ensure_deduplicated_history
from shiftledger.plans.migrate import rename_from_headers
from shiftledger.plans.refresh import build_lineage_metadata
from shiftledger.session import run_concurrently
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.store import Store
from shiftledger.sources.table import Table


def publish_to_catalog(store: Store, database: str, lookup_name: str) -> list[str]:
    """Register the five core tables in ``database`` and return their names.

    Missing tables are created. Derived tables are rebuilt from the history and lookup tables in the catalog.
    Each table is replaced atomically: readers see the old rows until the write completes, then only the new ones.
    """
    spark = store.spark
    histories = [store.history(feed) for feed in FEEDS]
    lookup = rename_from_headers(spark.table(lookup_name))

    def register_and_read(table: Table) -> DataFrame:
        return spark.table(table.register(database))

    def publish_feed(feed: Feed) -> tuple[DataFrame, DataFrame]:
        history = ensure_deduplicated_history(store, feed)
        merged_table = store.merged(feed)
        history_df = register_and_read(history)
        merged_table.replace(
            feed.merge(history_df), build_lineage_metadata([history]), gather=False
        )
        return history_df, register_and_read(merged_table)

    history_dfs, merged_dfs = zip(*run_concurrently(spark, publish_feed, FEEDS))
    report = join_report(*merged_dfs, lookup, detect_skewed_staff_days(*history_dfs))
    store.report.replace(
        report, build_lineage_metadata(histories, lookup), gather=False
    )
    store.report.register(database)
    return [table.name for table in store.core_tables()]


def build_data_dictionary(
    spark: SparkSession, database: str, table_names: Iterable[str]
) -> DataFrame:
    """Return the data type and exact row, null and distinct counts of each table's columns, excluding ``seq``.

    Each table is scanned once, with partial aggregation before the shuffle. A zero-count row is added for every
    column so that the columns of empty tables are listed too.
    """

    def count_values(table_name: str) -> DataFrame:
        df = spark.table(f"{quoted(database)}.{quoted(table_name)}").drop("seq")
        values = F.array(
            *(F.col(quoted(column)).cast("string") for column in df.columns)
        )
        counts = (
            df.select(F.posexplode(values).alias("place", "value"))
            .groupBy("place", "value")
            .count()
        )
        zero_counts = spark.range(len(df.columns), numPartitions=1).select(
            "id", F.lit(None), F.lit(0)
        )
        col_name, dtype = (
            F.get(F.lit(list(items)), F.col("place").cast("int"))
            for items in zip(*df.dtypes)
        )
        return counts.union(zero_counts).withColumns(
            {
                "table_name": F.lit(table_name),
                "column_name": col_name,
                "data_type": dtype,
            }
        )

    return (
        reduce(DataFrame.union, map(count_values, table_names))
        .groupBy("table_name", "column_name", "data_type")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    lookup_name: str | None = None,
) -> DataFrame:
    """Publish a store built from both histories to the catalog and return the data dictionary of its five tables.

    By default, a new database is created and the lookup in ``data_dir`` is registered in a second new database.
    """
    data = Dataset(spark, data_dir)
    database = database or f"attendance_{uuid.uuid4().hex}"
    lookup_name = lookup_name or Table(spark, data.path("manager_paths")).register(
        f"{database}_hr", "manager_paths"
    )
    table_names = publish_to_catalog(
        data.new_store(*FEEDS, period="month"), database, lookup_name
    )
    return build_data_dictionary(spark, database, table_names)
