"""Load exports with row-level lineage to support point-in-time reports and export rollback.

Each history table has a ``<name>_deliveries`` table with one record per cleaned row and source export, where ``seq``
is the delivery's position in the store's arrival order. A history row takes the ``seq`` of its first delivery.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.feeds import FEEDS, Feed
from shiftledger.operators.cleaning import clean_export
from shiftledger.operators.dedup import deduplicate_mostly_unique
from shiftledger.operators.joins import join_null_safe, hash_keys, build_key_filter
from shiftledger.operators.ordering import number_rows
from shiftledger.operators.report import build_report_from_histories
from shiftledger.plans.history import HistoryMetadata, append_if_absent
from shiftledger.plans.incremental import catch_up_derived
from shiftledger.plans.load import (
    dedup_history_and_append,
    append_new_rows,
    inspect_batch,
    get_effective_cutoff,
    quarantine_malformed,
)
from shiftledger.plans.replay import validate_exports
from shiftledger.schemas import (
    CUTOFF,
    DAY,
    FISCAL_WEEK_COLUMNS,
    NUMBER,
    REPORT_SCHEMA,
    STAFF_DAY_KEYS,
    TEXT,
    schema,
)
from shiftledger.session import materialize, run_concurrently
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.store import Store
from shiftledger.sources.table import History

WITHDRAWALS_SCHEMA = schema(
    kind=TEXT,
    seq=NUMBER,
    export_id=NUMBER,
    staff_no=NUMBER,
    work_date=DAY,
    outcome=TEXT,
    kept_seq=NUMBER,
    kept_export_id=NUMBER,
)


def get_withdrawals_table(store: Store, feed: Feed) -> History:
    """Return the table that logs the outcome for each history row first delivered by a withdrawn export."""
    return store.growing_table(f"{feed.table}_withdrawals", WITHDRAWALS_SCHEMA)


def load_with_lineage(
    store: Store, feed: Feed, raw: DataFrame, cutoff: date = CUTOFF
) -> int:
    """Load the exports in ``raw`` by ascending ``export_id``, record their lineage and return the appended row count.

    All exports are loaded in one pass, using their declared columns. A malformed date quarantines only that row.
    Deliveries are written first and only once per export, so an interrupted load is safe to retry.
    """
    history = store.history(feed)
    deliveries = store.deliveries(feed)
    batch = inspect_batch(
        feed,
        raw.select(*feed.export_schema.names),
        get_effective_cutoff(store, feed, cutoff),
    )
    metadata = HistoryMetadata.completed(history)
    start_seq = max(
        metadata.next_seq, deliveries.notes.get("next_seq", metadata.next_seq)
    )
    next_seq = start_seq + batch.rows_kept

    cleaned = clean_export(feed, batch.raw, batch.cutoff, keep=["export_id"])
    if deliveries.exists():
        cleaned = join_null_safe(
            cleaned,
            deliveries.read().select("export_id").distinct(),
            ["export_id"],
            "left_anti",
        )
    new_deliveries = materialize(
        deduplicate_mostly_unique(cleaned).withColumnRenamed("seq", "export_seq")
    )
    sequenced = number_rows(
        new_deliveries, ["export_id", "export_seq"], "seq", start=start_seq
    )
    deliveries.append(sequenced, {"next_seq": next_seq}, gather=False)
    quarantine_malformed(store, batch, stable_seq=True)

    rows = (
        deliveries.read(batch.days)
        .filter(F.col("seq") >= metadata.next_seq)
        .select("seq", *_get_value_columns(feed))
    )
    updated_metadata = metadata.changed(
        distinct=True, next_seq=next_seq, stream_start=None
    )
    if metadata.distinct:
        return append_new_rows(history, batch, rows, updated_metadata)
    return dedup_history_and_append(
        history, batch, rows, metadata.next_seq, updated_metadata
    )


def build_report_as_of(store: Store, lookup: DataFrame, export_id: int) -> DataFrame:
    """Rebuild the report as it was before the first load above ``export_id``, flagging rows that are ``still_current``.

    ``seq`` increases across loads, so a history snapshot is a range predicate that can be pushed down to the scan.
    Only staff days affected by later loads are merged again and compared. Nothing is written to the store.
    """
    histories = {feed: store.history(feed).read() for feed in FEEDS}
    snapshots, later_keys = [], []
    for feed, rows in histories.items():
        boundary_seq = _first_seq_after(store.deliveries(feed), export_id)
        is_later = (
            F.lit(False) if boundary_seq is None else F.col("seq") >= boundary_seq
        )
        snapshots.append(rows.filter(~is_later))
        later_keys.append(rows.filter(is_later).select(hash_keys(rows, feed.staff_day)))
    key_hashes = materialize(reduce(DataFrame.union, later_keys).distinct())
    affected_filter = build_key_filter(key_hashes, key_hashes.count())

    as_of_report = materialize(
        build_report_from_histories(*snapshots, lookup), wide=True
    )
    current_report = build_report_from_histories(
        *(
            affected_filter.keep(rows, feed.staff_day)
            for feed, rows in histories.items()
        ),
        lookup,
    )
    compared = join_null_safe(
        affected_filter.keep(as_of_report, STAFF_DAY_KEYS),
        current_report.withColumn("still_current", F.lit(True)),
        REPORT_SCHEMA.names,
    )
    unaffected = affected_filter.drop(as_of_report, STAFF_DAY_KEYS).withColumn(
        "still_current", F.lit(True)
    )
    return unaffected.unionByName(compared.fillna({"still_current": False})).select(
        *REPORT_SCHEMA.names, "still_current"
    )


def withdraw(store: Store, exports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Roll back ``exports``, identified by ``kind`` and ``export_id``, from the five core tables.

    Returns the rows they delivered first, each either ``kept`` at the ``seq`` of its next delivery or ``removed``.
    Only loads with lineage count as deliveries. The exports' delivery records are deleted last, so an interrupted
    job is safe to retry. Afterwards, corrected exports can be loaded under the same ids.
    """
    exports = materialize(exports.select("kind", "export_id").distinct())
    run_concurrently(
        store.spark, lambda feed: _roll_back_exports(store, feed, exports), FEEDS
    )
    catch_up_derived(store, lookup)
    outcomes = reduce(
        DataFrame.union, (get_withdrawals_table(store, feed).read() for feed in FEEDS)
    )
    return outcomes.join(exports, ["kind", "export_id"], "left_semi").select(
        *WITHDRAWALS_SCHEMA.names
    )


def _roll_back_exports(store: Store, feed: Feed, exports: DataFrame) -> None:
    history = store.history(feed)
    deliveries = store.deliveries(feed)
    value_cols = _get_value_columns(feed)
    if not deliveries.exists():
        return
    withdrawn_ids = F.broadcast(
        exports.filter(F.col("kind") == feed.kind).select("export_id")
    )
    # Safe to collect: two-digit years limit the result to 100 years of dates.
    days = (
        deliveries.read()
        .join(withdrawn_ids, "export_id", "left_semi")
        .agg(F.collect_set(feed.day))
        .first()[0]
    )
    if not days:
        return

    delivered = deliveries.read(days)
    delivery_order = F.struct("seq", "export_seq", "export_id")
    withdrawn = delivered.join(withdrawn_ids, "export_id", "left_semi")
    withdrawn_count = withdrawn.count()
    seq_filter, value_filter = (
        build_key_filter(withdrawn.select(hash_keys(withdrawn, keys)), withdrawn_count)
        for keys in (["seq"], value_cols)
    )
    first_deliveries = withdrawn.join(
        seq_filter.keep(history.read(days), ["seq"]), "seq", "left_semi"
    )
    remaining = value_filter.keep(delivered, value_cols).join(
        withdrawn_ids, "export_id", "left_anti"
    )
    replacements = remaining.groupBy(*value_cols).agg(
        F.min(delivery_order).alias("kept")
    )
    affected = materialize(join_null_safe(first_deliveries, replacements, value_cols))

    if not affected.isEmpty():
        outcome = F.when(F.col("kept").isNull(), "removed").otherwise("kept")
        log_rows = affected.select(
            F.lit(feed.kind),
            "export_seq",
            "export_id",
            *feed.staff_day,
            outcome,
            "kept.export_seq",
            "kept.export_id",
        )
        append_if_absent(
            get_withdrawals_table(store, feed),
            log_rows.toDF(*WITHDRAWALS_SCHEMA.names),
            WITHDRAWALS_SCHEMA.names,
        )
        resequenced = feed.derive(
            affected.filter(F.col("kept").isNotNull()).select("kept.seq", *value_cols)
        )
        existing = history.read()
        unaffected_candidates = seq_filter.keep(existing, ["seq"]).join(
            affected.select("seq"), "seq", "left_anti"
        )
        unaffected = seq_filter.drop(existing, ["seq"]).unionByName(
            unaffected_candidates
        )
        history.replace(
            unaffected.unionByName(resequenced, allowMissingColumns=True),
            history.notes,
            gather=False,
        )
    deliveries.replace(
        deliveries.read().join(withdrawn_ids, "export_id", "left_anti"),
        deliveries.notes,
        gather=False,
    )


def _get_value_columns(feed: Feed) -> list[str]:
    return [
        name
        for name in feed.history_schema.names
        if name not in ("seq", *FISCAL_WEEK_COLUMNS)
    ]


def _first_seq_after(deliveries: History, export_id: int) -> int | None:
    if not deliveries.exists():
        return None
    return (
        deliveries.read()
        .filter(F.col("export_id") > export_id)
        .agg(F.min("seq"))
        .first()[0]
    )


def report_as_of(
    spark: SparkSession, data_dir: str, export_id: int = 600_000
) -> DataFrame:
    """Load all exports and return the report as of ``export_id``, for resolving payroll disputes."""
    data = Dataset(spark, data_dir)
    return build_report_as_of(_build_loaded_store(data), data.manager_paths, export_id)


def withdraw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all exports, roll back those with a malformed date, and return the outcome for each affected row."""
    data = Dataset(spark, data_dir)
    validation_results = reduce(
        DataFrame.union, (validate_exports(feed, data.export(feed)) for feed in FEEDS)
    )
    return withdraw(
        _build_loaded_store(data),
        validation_results.filter("status = 'refused'"),
        data.manager_paths,
    )


def _build_loaded_store(data: Dataset) -> Store:
    store = data.new_store(*FEEDS, period="month")
    run_concurrently(
        data.spark,
        lambda feed: load_with_lineage(store, feed, data.export(feed)),
        FEEDS,
    )
    return store
