"""Alerts for staff days with unpaired punches, cleared when a correction arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftledger.feeds import CLOCKINGS
from shiftledger.functions.punches import piece_count
from shiftledger.operators.dedup import (
    distinct_rows,
    get_distinct_new_rows,
    value_columns,
)
from shiftledger.operators.staff_days import get_versions_with_punches
from shiftledger.plans.load import inspect_batch, read_match_candidates
from shiftledger.plans.refresh import DerivedTable
from shiftledger.schemas import DAY, NUMBER, STAFF_DAY_KEYS, TEXT, schema
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.store import Store
from shiftledger.sources.table import History, PartitionSpec, Table
from shiftledger.streaming.runner import replay_as_streams, start_stream

VERSIONS_SCHEMA = schema(seq=NUMBER, staff_no=NUMBER, work_date=DAY, clockings=TEXT)
ALERTS_SCHEMA = schema(
    staff_no=NUMBER, work_date=DAY, clockings=TEXT, seq=NUMBER, versions=NUMBER
)


def punch_versions(store: Store) -> History:
    """Return the history table of staff-day versions seen by the stream."""
    return store.growing_table(
        "punch_versions", VERSIONS_SCHEMA, PartitionSpec("work_date", "month")
    )


def open_alerts(store: Store) -> Table:
    """Return the table of staff days that still have a missing punch."""
    return store.table(
        "missing_punch_alerts", ALERTS_SCHEMA, PartitionSpec("work_date", store.period)
    )


def unpaired_days(versions: DataFrame) -> DataFrame:
    """Return staff days whose latest version has an odd number of punch tokens. Redelivered versions are ignored."""
    latest_df = (
        distinct_rows(versions)
        .groupBy(*STAFF_DAY_KEYS)
        .agg(
            F.max_by("clockings", "seq").alias("clockings"),
            F.max("seq").alias("seq"),
            F.count("*").alias("versions"),
        )
    )
    return latest_df.filter(piece_count("clockings") % 2 == 1)


def start_punch_alerts(
    store: Store, raw: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Start a query that raises and clears alerts after each micro-batch of the clockings stream ``raw``."""
    versions = punch_versions(store)
    alerts = DerivedTable(
        open_alerts(store), STAFF_DAY_KEYS, {versions: STAFF_DAY_KEYS}, unpaired_days
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch = inspect_batch(CLOCKINGS, batch_df)
        incoming_df = get_versions_with_punches(batch.cleaned).select(
            *VERSIONS_SCHEMA.names
        )
        existing_df = read_match_candidates(
            versions, batch, incoming_df, value_columns(incoming_df)
        )
        versions.append(
            get_distinct_new_rows(incoming_df, existing_df, overtaking=True)
        )
        alerts.catch_up()
        versions.gather_recent_loads()

    return start_stream(store, "punch_alerts", raw, process_batch, every)


def stream_missing_punch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clockings export and return the alerts that are still open when it ends."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store(period="week")
    replay_as_streams(
        [dataset.export(CLOCKINGS)], lambda raw: start_punch_alerts(store, raw)
    )
    return open_alerts(store).read()
