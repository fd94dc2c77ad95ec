"""Replay a backlog of exports in a single pass, with the same result as sequential strict loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.feeds import FEEDS, Feed
from shiftledger.functions.dates import parse_short_date
from shiftledger.operators.cleaning import clean_export, is_malformed
from shiftledger.operators.joins import broadcast_if_small, join_null_safe
from shiftledger.operators.ordering import number_rows
from shiftledger.plans.history import (
    HistoryMetadata,
    append_and_dedup,
    append_if_absent,
)
from shiftledger.plans.load import inspect_batch, find_new_rows, get_effective_cutoff
from shiftledger.schemas import CUTOFF, NUMBER, TEXT, schema
from shiftledger.session import materialize, run_concurrently
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.store import Store
from shiftledger.sources.table import History

LEDGER_SCHEMA = schema(
    kind=TEXT,
    export_id=NUMBER,
    status=TEXT,
    rows_read=NUMBER,
    malformed_rows=NUMBER,
    rows_kept=NUMBER,
    rows_appended=NUMBER,
)


def get_load_ledger(store: Store, feed: Feed) -> History:
    """Return the table recording the outcome of each replayed export when it was first loaded or rejected."""
    return store.growing_table(f"{feed.table}_ledger", LEDGER_SCHEMA)


def validate_exports(feed: Feed, raw_df: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Return each export's ``status`` and row counts. An export with any malformed date is rejected."""

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    malformed_count = count_where(is_malformed(feed.day))
    in_range_count = count_where(parse_short_date(feed.day) >= F.lit(cutoff))
    return (
        raw_df.groupBy("export_id", feed.day)
        .count()
        .groupBy(F.lit(feed.kind).alias("kind"), "export_id")
        .agg(
            F.when(malformed_count == 0, "loaded").otherwise("refused").alias("status"),
            F.sum("count").alias("rows_read"),
            malformed_count.alias("malformed_rows"),
            F.when(malformed_count == 0, in_range_count)
            .otherwise(0)
            .alias("rows_kept"),
        )
    )


def replay_backlog(
    store: Store, feed: Feed, raw_df: DataFrame, cutoff: date = CUTOFF
) -> int:
    """Load the exports in ``raw_df`` in ascending ``export_id`` order and return the number of rows appended.

    An export with a malformed date is rejected entirely. Each new row is attributed to the first loaded export that
    contains it. The ledger is written before the rows, so its counts stay correct if the job is rerun.
    """
    history = store.history(feed)
    batch = inspect_batch(feed, raw_df, get_effective_cutoff(store, feed, cutoff))
    metadata = HistoryMetadata.completed(history)
    validation_df = materialize(validate_exports(feed, raw_df, batch.cutoff))

    rejected_df = broadcast_if_small(
        validation_df.filter("status = 'refused'").select("export_id")
    )
    accepted_df = join_null_safe(
        raw_df, rejected_df, ["export_id"], "left_anti"
    ).withColumn("seq", F.struct("export_id", "seq"))
    new_df = find_new_rows(
        history, batch, clean_export(feed, accepted_df, batch.cutoff)
    )
    sequenced_df = number_rows(
        new_df.withColumnRenamed("seq", "_arrival"),
        ["_arrival"],
        "seq",
        start=metadata.next_seq,
    )

    append_counts_df = sequenced_df.groupBy("_arrival.export_id").agg(
        F.count("*").alias("rows_appended")
    )
    ledger_df = validation_df.join(append_counts_df, "export_id", "left").fillna(
        {"rows_appended": 0}
    )
    append_if_absent(get_load_ledger(store, feed), ledger_df, ["export_id", "status"])
    new_metadata = metadata.changed(
        distinct=True, next_seq=metadata.next_seq + batch.rows_kept, stream_start=None
    )
    if metadata.distinct:
        return history.append(feed.derive(sequenced_df.drop("_arrival")), new_metadata)
    return append_and_dedup(
        history, feed, sequenced_df.drop("_arrival"), metadata.next_seq, new_metadata
    )


def replay_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both export tables into copies of their histories, and return the load ledger."""
    data = Dataset(spark, data_dir)
    store = data.new_store(*FEEDS)
    run_concurrently(
        spark, lambda feed: replay_backlog(store, feed, data.export(feed)), FEEDS
    )
    audit_ledger_df, clock_ledger_df = (
        get_load_ledger(store, feed).read() for feed in FEEDS
    )
    return audit_ledger_df.union(clock_ledger_df)
