"""Build the attendance report by joining merged audits, merged clockings and the line-manager lookup."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.text import as_text
from shiftledger.operators import skew
from shiftledger.operators.consolidate import merge_audit_groups, merge_clock_days
from shiftledger.operators.joins import hash_keys, build_key_filter
from shiftledger.operators.shuffles import (
    DayRangePartitioner,
    repartition_by_range,
    get_partition_columns,
)
from shiftledger.schemas import (
    AUDIT_GROUPS_SCHEMA,
    AUDIT_DAY_KEYS,
    CLOCK_DAYS_SCHEMA,
    REPORT_SCHEMA,
    STAFF_DAY_KEYS,
)
from shiftledger.session import materialize, run_concurrently, get_parallelism

# A skewed staff day's report rows are written by up to this many tasks, each with a copy of its clock row.
_SALTS = 32
# Broadcast threshold: this many manager paths produce a hash table of about 200 MB.
BROADCAST_PATHS = 1_500_000

_REPORTED = [name for name in AUDIT_GROUPS_SCHEMA.names if name != "subject_name"]


def rename_to_staff_day_keys(audits: DataFrame) -> DataFrame:
    """Rename the audit staff id and work day columns to match the clockings' join keys."""
    return audits.withColumnsRenamed(dict(zip(AUDIT_DAY_KEYS, STAFF_DAY_KEYS)))


def join_on_staff_day(audits: DataFrame, clock_days: DataFrame) -> DataFrame:
    """Inner join each audit row to the clocking row for its staff day. Null keys never match."""
    return rename_to_staff_day_keys(audits).join(clock_days, list(STAFF_DAY_KEYS))


def join_manager_paths(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join ``lm_path`` on an exact string match of ``staff_no``, producing one row per distinct path.

    The lookup grows with the workforce, so it is counted first and only broadcast up to ``BROADCAST_PATHS`` rows.
    """
    paths = lookup.select("employee_id", "lm_path").distinct()
    if _can_broadcast(lookup):
        paths = F.broadcast(paths)
    return rows.join(
        paths, as_text(F.col("staff_no")) == F.col("employee_id"), "left"
    ).drop("employee_id")


def detect_skewed_staff_days(audits: DataFrame, clockings: DataFrame) -> Column | None:
    """Return a predicate on ``staff_no`` and ``work_date`` matching the histories' skewed staff days, or None."""
    return skew.crowded_keys(
        clockings.select(*STAFF_DAY_KEYS)
        .union(audits.select(*AUDIT_DAY_KEYS))
        .dropna(),
        STAFF_DAY_KEYS,
    )


def join_report(
    audit_groups: DataFrame,
    clock_days: DataFrame,
    lookup: DataFrame,
    skew_condition: Column | None = None,
) -> DataFrame:
    """Report the punches, changes and their actors, fiscal week and manager path for each audited staff day.

    The output is deduplicated. A shared badge's long values repeat on each of its rows, so they are only replicated
    after the final shuffle, which range-partitions by day ready for writing. Days from ``detect_skewed_staff_days``
    are joined separately, with their audit rows salted, so that no single task has to write all rows of such a day.
    """
    audited_days = _prefilter_audited_days(clock_days, audit_groups)
    return _build_with_skew_split(
        partial(_join_by_day, lookup=lookup), audit_groups, audited_days, skew_condition
    )


def build_report_by_day(
    audits: DataFrame, clockings: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Build the ``join_report`` output directly from the histories, filtering out unaudited days before merging.

    Each history is shuffled once by day range, then merged and joined within its partitions. This requires a
    broadcastable lookup and matching key types. Otherwise the merged rows are materialized and shuffled again.
    """
    audited_clockings = _prefilter_audited_days(clockings, audits)
    skew_condition = detect_skewed_staff_days(audits, clockings)
    if _key_types_match(audits, clockings) and _can_broadcast(lookup):
        return _build_with_skew_split(
            partial(_merge_and_join, lookup=lookup),
            audits,
            audited_clockings,
            skew_condition,
        )
    merge_inputs = {merge_audit_groups: audits, merge_clock_days: audited_clockings}
    merged = run_concurrently(
        audits.sparkSession,
        lambda merge_fn: materialize(merge_fn(merge_inputs[merge_fn])),
        merge_inputs,
    )
    return _build_with_skew_split(
        partial(_join_by_day, lookup=lookup), *merged, skew_condition
    )


def build_report_from_histories(
    audits: DataFrame, clockings: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Build the attendance report in a single plan that shuffles non-skewed days once and materializes no merged table."""

    def build_report(
        audits: DataFrame, clockings: DataFrame, is_crowd: bool
    ) -> DataFrame:
        return _join_with_salting(
            merge_audit_groups(audits, is_crowd),
            merge_clock_days(clockings, is_crowd),
            is_crowd,
            lookup,
        )

    return _build_with_skew_split(
        build_report, audits, clockings, detect_skewed_staff_days(audits, clockings)
    )


def _build_with_skew_split(
    build_report: Callable[[DataFrame, DataFrame, bool], DataFrame],
    audits: DataFrame,
    clockings: DataFrame,
    skew_condition: Column | None,
) -> DataFrame:
    def build_subset(condition: Column, is_crowd: bool) -> DataFrame:
        filtered_audits = rename_to_staff_day_keys(audits.drop(*STAFF_DAY_KEYS)).filter(
            condition
        )
        return build_report(
            filtered_audits.withColumnsRenamed(
                dict(zip(STAFF_DAY_KEYS, AUDIT_DAY_KEYS))
            ),
            clockings.filter(condition),
            is_crowd,
        )

    if skew_condition is None:
        return build_report(audits, clockings, False)
    return build_subset(~skew_condition, False).union(
        build_subset(skew_condition, True)
    )


def _prefilter_audited_days(clockings: DataFrame, audits: DataFrame) -> DataFrame:
    """Prefilter clock rows to the audited staff days. The result may still include unaudited days."""
    if not _key_types_match(audits, clockings):
        return clockings
    audit_keys = rename_to_staff_day_keys(audits.select(*AUDIT_DAY_KEYS))
    return build_key_filter(
        audit_keys.select(hash_keys(audit_keys, STAFF_DAY_KEYS)), audit_keys.count()
    ).keep(clockings, STAFF_DAY_KEYS)


def _key_types_match(audits: DataFrame, clockings: DataFrame) -> bool:
    return (
        rename_to_staff_day_keys(audits.select(*AUDIT_DAY_KEYS)).dtypes
        == clockings.select(*STAFF_DAY_KEYS).dtypes
    )


def _merge_and_join(
    audits: DataFrame, clockings: DataFrame, is_crowd: bool, lookup: DataFrame
) -> DataFrame:
    if is_crowd:
        return _join_with_salting(
            merge_audit_groups(audits, is_crowd),
            merge_clock_days(clockings, is_crowd),
            is_crowd,
            lookup,
        )
    audits = audits.dropna(subset=AUDIT_DAY_KEYS)
    clockings = clockings.dropna(subset=STAFF_DAY_KEYS)
    partitioner = DayRangePartitioner(
        audits.select("item_date").union(clockings.select("work_date"))
    )
    audit_groups = merge_audit_groups(audits, is_crowd, partitioner)
    clock_days = merge_clock_days(clockings, is_crowd, partitioner)
    actions = rename_to_staff_day_keys(
        audit_groups.select(*_REPORTED, *get_partition_columns(audit_groups))
    )
    return join_manager_paths(_join_in_day_ranges(actions, clock_days), lookup).select(
        *REPORT_SCHEMA.names
    )


def _join_by_day(
    audit_groups: DataFrame, clock_days: DataFrame, is_crowd: bool, lookup: DataFrame
) -> DataFrame:
    if is_crowd:
        return _join_with_salting(audit_groups, clock_days, is_crowd, lookup)
    actions = rename_to_staff_day_keys(audit_groups.select(*_REPORTED))
    clock_days = clock_days.select(*CLOCK_DAYS_SCHEMA.names)
    row_count = actions.count() + clock_days.count()
    if _can_broadcast(lookup):
        return join_manager_paths(
            _join_in_day_ranges(actions, clock_days, row_count), lookup
        ).select(*REPORT_SCHEMA.names)
    return _join_in_day_ranges(
        join_manager_paths(actions, lookup), clock_days, row_count
    ).select(*REPORT_SCHEMA.names)


def _join_in_day_ranges(
    actions: DataFrame, clock_days: DataFrame, size: int = 0
) -> DataFrame:
    """Compute ``join_on_staff_day`` for distinct actions with a window, as a join would spread each day over all tasks.

    Unless both inputs are already partitioned by day range, their ``size`` rows are range-partitioned first.
    """
    keys = ["work_date", "staff_no", *get_partition_columns(clock_days)]
    sides = {"action": actions, "clock": clock_days}
    action_rows, clock_rows = (
        df.dropna(subset=STAFF_DAY_KEYS).withColumn("side", F.lit(name))
        for name, df in sides.items()
    )
    combined = action_rows.unionByName(clock_rows, allowMissingColumns=True)
    partitioned = (
        combined
        if get_partition_columns(combined)
        else repartition_by_range(combined, keys, size)
    )
    side_structs = [
        F.when(F.col("side") == name, F.struct(*df.drop(*keys).columns)).alias(name)
        for name, df in sides.items()
    ]
    # The clock row has a null action, so it sorts first. Duplicate actions end up adjacent.
    day_window = Window.partitionBy(*keys).orderBy("action")
    clock = F.first("clock").over(day_window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        partitioned.select(*keys, *side_structs)
        .withColumns({"clock": clock, "previous": F.lag("action").over(day_window)})
        .filter("clock is not null and action is distinct from previous")
        .select(*STAFF_DAY_KEYS, "action.*", "clock.*")
    )


def _can_broadcast(lookup: DataFrame) -> bool:
    return lookup.count() <= BROADCAST_PATHS


def _join_with_salting(
    audit_groups: DataFrame, clock_days: DataFrame, is_crowd: bool, lookup: DataFrame
) -> DataFrame:
    actions = join_manager_paths(
        rename_to_staff_day_keys(audit_groups.select(*_REPORTED).distinct()), lookup
    )
    if not is_crowd:
        return join_on_staff_day(actions, clock_days).select(*REPORT_SCHEMA.names)
    # Set the partition count explicitly, as Spark would use too few partitions for these narrow rows.
    join_keys = [*STAFF_DAY_KEYS, "salt"]
    num_partitions = get_parallelism(actions.sparkSession)
    salted = actions.withColumn(
        "salt", F.pmod(F.hash("actor", "from_value", "to_value"), F.lit(_SALTS))
    )
    replicated = clock_days.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    )
    return (
        salted.repartition(num_partitions, *join_keys)
        .join(replicated.repartition(num_partitions, *join_keys), join_keys)
        .select(*REPORT_SCHEMA.names)
    )
