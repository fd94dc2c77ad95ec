"""Streaming aggregations of audit activity: hourly action counts and per-actor sessions.

The history tables do not store the time of day, so each stream maintains its own table of deduplicated
actions. That table is partitioned by date, and a micro-batch reads and re-aggregates only the affected days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftledger.feeds import AUDITS
from shiftledger.functions.columns import prevent_inlining, row_fingerprint
from shiftledger.functions.dates import parse_action_time
from shiftledger.operators.dedup import filter_new_rows
from shiftledger.operators.staff_days import is_punch_change
from shiftledger.plans.history import collect_distinct_days
from shiftledger.plans.refresh import DerivedTable
from shiftledger.schemas import DAY, NUMBER, TEXT, TIME, schema
from shiftledger.session import materialize
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.store import Store
from shiftledger.sources.table import PartitionSpec, Table
from shiftledger.streaming.runner import replay_as_streams, start_stream

SESSION_GAP_MINUTES = 30

HOURLY_ACTIONS_SCHEMA = schema(
    hour_start=TIME,
    action_name=TEXT,
    actions=NUMBER,
    first_action=TIME,
    last_action=TIME,
    action_day=DAY,
)
ACTOR_SLOTS_SCHEMA = schema(
    slot_start=TIME,
    actor=TEXT,
    actions=NUMBER,
    changes=NUMBER,
    first_action=TIME,
    last_action=TIME,
    action_day=DAY,
)


def hourly_actions(store: Store) -> Table:
    """Return the table of action counts and first and last action times per hour and action name."""
    return store.table(
        "hourly_actions", HOURLY_ACTIONS_SCHEMA, PartitionSpec("action_day", "month")
    )


def actor_slots(store: Store) -> Table:
    """Return the table of action counts per actor and slot.

    A slot is a tumbling window as long as the session gap, so its actions always belong to the same session.
    """
    return store.table(
        "actor_slots", ACTOR_SLOTS_SCHEMA, PartitionSpec("action_day", store.period)
    )


def deduplicate_actions(raw: DataFrame) -> DataFrame:
    """Return the distinct raw audit rows with a valid action time, adding ``acted_at`` and a row hash ``digest``.

    Duplicates are combined map-side, so even a heavily repeated row costs only one shuffle record per task.
    """
    digest = F.unhex(F.sha2(row_fingerprint(AUDITS.headers.values()), 256)).alias(
        "digest"
    )
    valid_df = raw.withColumn(
        "acted_at", prevent_inlining(parse_action_time("action_time"))
    ).dropna(subset="acted_at")
    action_day = F.col("acted_at").cast("date").alias("action_day")
    return valid_df.select(
        "actor", "action_name", "acted_at", digest, action_day
    ).distinct()


def sessionize_actor_slots(slots_df: DataFrame) -> DataFrame:
    """Merge each actor's slots into sessions, starting a new session when inactivity exceeds the session gap.

    Even an automated actor adds only a few dozen slots per day to its window partition.
    """
    actor_window = Window.partitionBy("actor").orderBy("slot_start")
    inactivity_gap = F.col("first_action") - F.lag("last_action").over(actor_window)
    return (
        slots_df.withColumn(
            "is_new",
            inactivity_gap > F.make_dt_interval(mins=F.lit(SESSION_GAP_MINUTES)),
        )
        .withColumn("session_no", F.count_if("is_new").over(actor_window))
        .groupBy("actor", "session_no")
        .agg(
            F.min("first_action").alias("session_start"),
            F.max("last_action").alias("session_end"),
            F.sum("actions").alias("actions"),
            F.sum("changes").alias("changes"),
        )
        .drop("session_no")
    )


def start_hourly_actions(
    store: Store, raw: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains hourly action counts for the audit stream ``raw``."""
    return _start_windowed_counts(
        store, raw, hourly_actions(store), ("hour_start", "action_name"), 60, every
    )


def start_actor_slots(
    store: Store, raw: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the slots of the audit stream ``raw``, the input to ``sessionize_actor_slots``."""
    with_actor_df = raw.filter(F.col("actor") != "")
    return _start_windowed_counts(
        store,
        with_actor_df,
        actor_slots(store),
        ("slot_start", "actor"),
        SESSION_GAP_MINUTES,
        every,
    )


def _start_windowed_counts(
    store: Store,
    raw: DataFrame,
    table: Table,
    keys: Sequence[str],
    window_minutes: int,
    every: str | None,
) -> StreamingQuery:
    window_start_col, group_col = keys

    def aggregate_actions(actions_df: DataFrame) -> DataFrame:
        return (
            actions_df.groupBy(
                "action_day",
                F.window("acted_at", f"{window_minutes} minutes"),
                group_col,
            )
            .agg(
                F.count("*").alias("actions"),
                F.count_if(is_punch_change()).alias("changes"),
                F.min("acted_at").alias("first_action"),
                F.max("acted_at").alias("last_action"),
            )
            .withColumn(window_start_col, F.col("window.start"))
            .select(*output_cols)
        )

    def process_batch(batch_df: DataFrame) -> None:
        actions_df = materialize(deduplicate_actions(batch_df))
        seen_table = store.growing_table(
            f"{table.name}_seen",
            actions_df.schema,
            PartitionSpec("action_day", "month"),
        )
        seen_table.append(
            filter_new_rows(
                actions_df,
                seen_table.read(collect_distinct_days(actions_df, "action_day")),
                ["digest"],
            )
        )
        DerivedTable(
            table,
            ("action_day", group_col),
            {seen_table: ("action_day", group_col)},
            aggregate_actions,
        ).catch_up()
        seen_table.gather_recent_loads()

    output_cols = table.read().columns
    return start_stream(store, table.name, raw, process_batch, every)


def stream_hourly_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit export and return distinct action counts per hour and action name."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store()
    replay_as_streams(
        [dataset.export(AUDITS)], lambda raw: start_hourly_actions(store, raw)
    )
    return hourly_actions(store).read().drop("action_day")


def stream_actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit export and return each actor's sessions, which help detect bulk editing."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store(period="week")
    replay_as_streams(
        [dataset.export(AUDITS)], lambda raw: start_actor_slots(store, raw)
    )
    return sessionize_actor_slots(actor_slots(store).read())
