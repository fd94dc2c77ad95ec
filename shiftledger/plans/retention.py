"""Erase staff who left before the retention date from every table in a store."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.feeds import AUDITS, CLOCKINGS, FEEDS
from shiftledger.functions.text import coerce_id, split_subject
from shiftledger.operators.joins import BROADCAST_CODES
from shiftledger.plans.daily import built_store
from shiftledger.plans.deliveries import get_withdrawals_table
from shiftledger.schemas import NUMBER, schema
from shiftledger.session import materialize, run_concurrently
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.staging import TrialFolder
from shiftledger.sources.store import Store
from shiftledger.sources.table import Table
from shiftledger.streaming.alerts import open_alerts, punch_versions

log = logging.getLogger(__name__)

RETENTION_DATE = date(2024, 10, 6)


@dataclass(frozen=True)
class ErasureReport:
    """The number of people erased, and the directories of earlier table versions that may still contain their rows."""

    people: int
    versions_to_expire: list[str]


def get_last_work_days(store: Store) -> DataFrame:
    """Return the ``last_day`` per ``staff_no`` across histories and archives, or null if it has no dated rows."""
    tables = [(store.history(feed), feed) for feed in FEEDS]
    tables += [
        (store.archive(feed), feed) for feed in FEEDS if store.archive(feed).exists()
    ]
    staff_days_df = reduce(
        DataFrame.union,
        (table.read().select(*feed.staff_day) for table, feed in tables),
    )
    return (
        staff_days_df.toDF("staff_no", "day")
        .groupBy("staff_no")
        .agg(F.max("day").alias("last_day"))
    )


def erase_inactive_staff(store: Store, retention_date: date) -> ErasureReport:
    """Erase all rows, including undated ones, of staff whose last work day is before ``retention_date``.

    Rows without a staff id are retained, as are rows that only reference a leaver as actor or manager. Tables with no
    leavers are not rewritten. Leaver ids are persisted first, because a restarted job could not derive them all from
    a partially erased store.

    Jobs never delete files from a caller-provided store. Erasure is complete only once the storage administrator has
    expired the ``versions_to_expire``.
    """
    pending_table = store.table("pending_erasures", schema(staff_no=NUMBER))
    inactive_df = (
        get_last_work_days(store)
        .filter(F.col("last_day") < F.lit(retention_date))
        .select("staff_no")
        .dropna()
    )
    leavers_df = materialize(
        inactive_df.union(pending_table.read()).distinct().toDF("_leaver")
    )

    def erase_from_table(table_and_id: tuple[Table, Column]) -> None:
        table, staff_id = table_and_id
        df = table.read()
        is_leaver = staff_id == F.col("_leaver")
        if (
            not df.select(staff_id.alias("_leaver"))
            .distinct()
            .join(leavers_df, "_leaver", "left_semi")
            .isEmpty()
        ):
            can_broadcast = leaver_count <= BROADCAST_CODES
            retained_df = df.join(
                F.broadcast(leavers_df) if can_broadcast else leavers_df,
                is_leaver,
                "left_anti",
            )
            table.tidy(retained_df, table.notes, gather=not can_broadcast)

    leaver_count = leavers_df.count()
    tables = _get_personal_data_tables(store)
    if leaver_count:
        pending_table.replace(leavers_df.toDF("staff_no"))
        run_concurrently(store.spark, erase_from_table, tables)
        pending_table.replace(pending_table.read().limit(0))
    report = ErasureReport(
        leaver_count, [path for table, _ in tables for path in table.earlier_versions()]
    )
    log.info(
        "Erased %d people; %d earlier table versions are left to expire",
        leaver_count,
        len(report.versions_to_expire),
    )
    return report


def _get_main_tables(store: Store) -> list[tuple[Table, Column]]:
    feed_tables = [
        (get_table(feed), F.col(feed.staff_id))
        for get_table in (store.history, store.merged)
        for feed in FEEDS
    ]
    return [*feed_tables, (store.report, F.col("staff_no"))]


def _get_personal_data_tables(store: Store) -> list[tuple[Table, Column]]:
    """Return every existing table that contains staff ids, paired with the expression that extracts the id."""
    main_tables = _get_main_tables(store)
    tables = [
        *main_tables,
        *(
            (store.table(f"{table.name}_changes"), staff_id)
            for table, staff_id in main_tables
        ),
        *(
            (get_table(feed), F.col(feed.staff_id))
            for get_table in (store.archive, store.deliveries)
            for feed in FEEDS
        ),
        *((get_withdrawals_table(store, feed), F.col("staff_no")) for feed in FEEDS),
        *(
            (get_table(store), F.col("staff_no"))
            for get_table in (open_alerts, punch_versions)
        ),
        (store.quarantine(AUDITS), split_subject("subject")["cascade_id"]),
        (store.quarantine(CLOCKINGS), coerce_id("staff_no")),
    ]
    return [(table, staff_id) for table, staff_id in tables if table.exists()]


def count_rows_per_person(store: Store) -> DataFrame:
    """Return the row ``count`` per ``table_name`` and ``staff_no`` in the five main tables."""
    staff_id_dfs = (
        table.read().select(
            F.lit(table.name).alias("table_name"), staff_id.alias("staff_no")
        )
        for table, staff_id in _get_main_tables(store)
    )
    return (
        reduce(DataFrame.union, staff_id_dfs).groupBy("table_name", "staff_no").count()
    )


def erase_leavers(
    spark: SparkSession, data_dir: str, retention_date: date = RETENTION_DATE
) -> DataFrame:
    """Erase leavers from a store built from the two histories, and count each person's rows before and after.

    This job creates the store itself, so it also deletes the earlier table versions.
    """
    trial_dir = TrialFolder(spark)
    store = built_store(Dataset(spark, data_dir), trial_dir.path)
    before_df, last_days_df = run_concurrently(
        spark, materialize, [count_rows_per_person(store), get_last_work_days(store)]
    )
    erase_inactive_staff(store, retention_date)
    trial_dir.remove_earlier_versions()

    counts_df = before_df.withColumnRenamed("count", "rows_before").unionByName(
        count_rows_per_person(store).withColumnRenamed("count", "rows_after"),
        allowMissingColumns=True,
    )
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("rows_before", "rows_after")
    ]
    return (
        counts_df.groupBy("table_name", "staff_no")
        .agg(*sum_exprs)
        .join(last_days_df, "staff_no", "left")
        .select("table_name", "staff_no", "last_day", "rows_before", "rows_after")
    )
