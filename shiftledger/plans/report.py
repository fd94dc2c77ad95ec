"""Build the attendance report and its dashboard extracts and rollups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.dates import fiscal_columns
from shiftledger.operators.report import build_report_from_histories
from shiftledger.schemas import FISCAL_WEEK_COLUMNS, NULL_SENTINEL, STAFF_DAY_KEYS
from shiftledger.session import materialize, new_workspace_path
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.extracts import publish_extracts, read_extracts

log = logging.getLogger(__name__)

_ROLLUP_COLUMNS = (*FISCAL_WEEK_COLUMNS, "organisation_group")
_ROLLUP_LEVELS = {0b000: "group", 0b001: "week", 0b011: "year", 0b111: "total"}


def attendance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report of punches, changes by actor, fiscal week and manager path for each audited staff day.

    Overwrites the store's reporting table and returns the rows read back from it.
    """
    data = Dataset(spark, data_dir)
    table = data.new_store().report
    table.replace(
        build_report_from_histories(data.audits, data.clockings, data.manager_paths),
        flat=True,
    )
    return table.read()


def publish_report_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report as JSON Lines per fiscal week, and return the rows read back from those files."""
    data = Dataset(spark, data_dir)
    location = new_workspace_path(spark, "extracts")
    publish_extracts(
        build_report_from_histories(data.audits, data.clockings, data.manager_paths),
        location,
    )
    log.info("Published the report to %s", location)
    return read_extracts(spark, location)


def build_report_rollup(report_df: DataFrame) -> DataFrame:
    """Count report rows, staff days, staff and actors per fiscal week and group, with exact subtotals.

    Three distinct counts in one rollup would expand every row sixteen times. To avoid that, staff and actors
    are each pre-aggregated to one row per week and group before the rollup.
    """
    df = report_df.withColumns(fiscal_columns("work_date"))
    # Each staff day belongs to one group and one week, so a 7-bit mask can track the distinct days.
    weekday_mask = F.bit_or(F.expr("shiftleft(1, weekday(work_date))"))
    staff_df = df.groupBy(*_ROLLUP_COLUMNS, "staff_no").agg(
        F.count("*").alias("report_rows"), F.bit_count(weekday_mask).alias("staff_days")
    )
    actors_df = (
        df.filter(F.col("actor") != NULL_SENTINEL)
        .select(*_ROLLUP_COLUMNS, "actor")
        .distinct()
    )

    sum_exprs = [F.sum(name).alias(name) for name in ("report_rows", "staff_days")]
    grouping_sets = [
        [*_ROLLUP_COLUMNS[:depth], "staff_no", "actor"]
        for depth in range(len(_ROLLUP_COLUMNS) + 1)
    ]
    per_person_df = (
        staff_df.unionByName(actors_df, allowMissingColumns=True)
        .groupingSets(grouping_sets, "staff_no", "actor", *_ROLLUP_COLUMNS)
        .agg(F.grouping_id().alias("level"), *sum_exprs)
    )
    level = F.coalesce(
        *(
            F.when(F.col("level") == grouping_id, name)
            for grouping_id, name in _ROLLUP_LEVELS.items()
        )
    )
    return per_person_df.groupBy(level.alias("rollup_level"), *_ROLLUP_COLUMNS).agg(
        *sum_exprs,
        F.count("staff_no").alias("staff_count"),
        F.count("actor").alias("actor_count"),
    )


def report_rollup_by_fiscal_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals of the attendance report by fiscal year, week and organisation group."""
    data = Dataset(spark, data_dir)
    report_df = build_report_from_histories(
        data.audits, data.clockings, data.manager_paths
    )
    return build_report_rollup(
        materialize(report_df.select(*STAFF_DAY_KEYS, "organisation_group", "actor"))
    )
