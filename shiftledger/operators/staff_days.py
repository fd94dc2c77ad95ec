"""Base views over the audit and clocking histories, shared by most analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.columns import prevent_inlining
from shiftledger.functions.punches import (
    MINUTES_PER_DAY,
    minute_of_day,
    punch_steps,
    total_minutes,
    valid_punches,
)
from shiftledger.functions.text import has_text
from shiftledger.operators.report import rename_to_staff_day_keys
from shiftledger.schemas import PUNCH_CHANGE_ACTIONS, STAFF_DAY_KEYS


def is_punch_change() -> Column:
    """Return a predicate matching audit rows that add, edit or delete a punch."""
    return F.col("action_name").isin(*PUNCH_CHANGE_ACTIONS)


def get_versions_with_punches(clockings: DataFrame) -> DataFrame:
    """Return the clock rows with non-null staff day keys and a non-empty ``clockings`` value."""
    return clockings.dropna(subset=STAFF_DAY_KEYS).filter(has_text("clockings"))


def get_current_versions(clockings: DataFrame) -> DataFrame:
    """Return each staff day's latest version with punches, adding ``punch_count`` and the ``steps`` between punches."""
    latest_values = [
        F.max_by(name, "seq").alias(name)
        for name in ("clockings", "organisation_group", "payroll_group")
    ]
    return (
        get_versions_with_punches(clockings)
        .groupBy(*STAFF_DAY_KEYS)
        .agg(F.max("seq").alias("seq"), *latest_values)
        .withColumn(
            "punches",
            prevent_inlining(valid_punches("clockings").cast("array<bigint>")),
        )
        .withColumns(
            {
                "punch_count": F.size("punches").cast("bigint"),
                "steps": punch_steps("punches"),
            }
        )
    )


def get_worked_days(clockings: DataFrame) -> DataFrame:
    """Return the current versions with at least one valid punch. A day is ``complete`` if its punch count is even.

    ``first_offset`` and ``last_offset`` are minutes since the start of the work day, exceeding 1440 after midnight.
    """
    derived_cols = {
        "first_offset": minute_of_day(F.get("punches", 0)),
        "last_offset": total_minutes("steps"),
        "complete": F.col("punch_count") % 2 == 0,
    }
    return (
        get_current_versions(clockings)
        .filter("punch_count > 0")
        .withColumns(derived_cols)
    )


def get_work_intervals(clockings: DataFrame) -> DataFrame:
    """Return the current versions' in/out pairs of non-zero duration, with ``start`` and ``end`` in epoch minutes."""
    cumulative_window = (
        Window.partitionBy(*STAFF_DAY_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midnight = F.unix_date("work_date").cast("bigint") * MINUTES_PER_DAY
    return (
        get_current_versions(clockings)
        .select(
            *STAFF_DAY_KEYS,
            "organisation_group",
            F.posexplode_outer("steps").alias("place", "step"),
        )
        .withColumn("end", midnight + F.sum("step").over(cumulative_window))
        .filter("place % 2 = 1 and step > 0")
        .select(
            *STAFF_DAY_KEYS,
            "organisation_group",
            (F.col("end") - F.col("step")).alias("start"),
            "end",
        )
    )


def mark_changed_days(days: DataFrame, audits: DataFrame) -> DataFrame:
    """Add a ``changed`` flag indicating whether the audit trail has a punch change for the row's staff day."""
    changed_days = (
        rename_to_staff_day_keys(audits.filter(is_punch_change()))
        .select(*STAFF_DAY_KEYS)
        .distinct()
    )
    return days.join(
        changed_days.withColumn("changed", F.lit(True)), list(STAFF_DAY_KEYS), "left"
    ).fillna({"changed": False})


def get_staff_names(clockings: DataFrame, audits: DataFrame) -> DataFrame:
    """Return ``staff_no`` and ``name`` for every row in either history with a non-null staff id."""
    clocking_names = clockings.select("staff_no", F.col("staff_name").alias("name"))
    return clocking_names.union(audits.select("cascade_id", "subject_name")).dropna(
        subset="staff_no"
    )
