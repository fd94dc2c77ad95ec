"""Punch anomalies that need review: errors, unaudited removals and suspected buddy punching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.functions.punches import (
    double_punches,
    is_punch,
    piece_count,
    valid_punches,
)
from shiftledger.operators.report import rename_to_staff_day_keys
from shiftledger.operators.similarity import find_frequent_pairs
from shiftledger.operators.staff_days import (
    get_current_versions,
    is_punch_change,
    get_versions_with_punches,
)
from shiftledger.schemas import STAFF_DAY_KEYS
from shiftledger.sources.dataset import Dataset

SUSPICIOUS_MATCHING_DAYS = 5


def find_punch_errors(clockings: DataFrame) -> DataFrame:
    """Find staff days whose latest version has invalid, unpaired or double punches, with one row per error type."""
    error_counts = {
        "invalid_piece": piece_count("clockings") - F.col("punch_count"),
        "unpaired": F.col("punch_count") % 2,
        "double_punch": double_punches("steps"),
    }
    exploded_errors = F.explode(
        F.map_from_arrays(F.lit(list(error_counts)), F.array(*error_counts.values()))
    )
    return (
        get_current_versions(clockings)
        .select(
            *STAFF_DAY_KEYS,
            exploded_errors.alias("problem", "occurrences"),
            "seq",
            "clockings",
        )
        .filter("occurrences > 0")
    )


def punch_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_punch_errors`` on the clock history in ``data_dir``."""
    return find_punch_errors(Dataset(spark, data_dir).clockings)


def find_unaudited_removals(audits: DataFrame, clockings: DataFrame) -> DataFrame:
    """Find staff days where a punch was removed between versions with no matching edit or delete in the audit trail.

    Both histories are aggregated to one row per staff day and time of day, so a staff day has at most 1440 punches.
    """
    # explode_outer keeps a version with no valid punches as a null punch, because it may be the current version.
    version_punches = get_versions_with_punches(clockings).select(
        *STAFF_DAY_KEYS,
        F.explode_outer(valid_punches("clockings")).alias("punch"),
        "seq",
    )
    audited_removals = (
        rename_to_staff_day_keys(audits)
        .filter(
            F.col("action_name").isin("Edit", "Delete") & is_punch(F.col("from_value"))
        )
        .select(
            *STAFF_DAY_KEYS,
            F.col("from_value").alias("punch"),
            F.lit(True).alias("logged"),
        )
    )
    punches = (
        version_punches.unionByName(audited_removals, allowMissingColumns=True)
        .groupBy(*STAFF_DAY_KEYS, "punch")
        .agg(
            F.max("seq").alias("last_listed"),
            (F.count("logged") == 0).alias("unaudited"),
        )
        .withColumn(
            "current", F.max("last_listed").over(Window.partitionBy(*STAFF_DAY_KEYS))
        )
    )
    return (
        punches.filter(
            F.col("punch").isNotNull() & (F.col("last_listed") < F.col("current"))
        )
        .groupBy(*STAFF_DAY_KEYS)
        .agg(
            F.count("*").alias("removed_punches"),
            F.count_if("unaudited").alias("unaudited_punches"),
            F.min(F.when(F.col("unaudited"), F.col("punch"))).alias("lowest_unaudited"),
        )
        .filter("unaudited_punches > 0")
    )


def unaudited_punch_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_unaudited_removals`` on the audit and clock histories in ``data_dir``."""
    dataset = Dataset(spark, data_dir)
    return find_unaudited_removals(dataset.audits, dataset.clockings)


def find_audit_mismatches(audits: DataFrame, clockings: DataFrame) -> DataFrame:
    """Find punches where the audit trail and the staff day's current version disagree, which may affect pay.

    Uses the latest change to each punch, ordered by action date (nulls first) and then ``seq``. ``problem`` is
    ``not_added`` if that change set a punch the version lacks, or ``not_removed`` if it removed one still present.
    """
    action = F.col("action_name")
    sort_key = F.struct("action_time", "seq", "sets")
    punches = {
        False: F.when(action != "Add", F.col("from_value")),
        True: F.when(action != "Delete", F.col("to_value")),
    }
    events = [
        F.struct(F.lit(is_added).alias("sets"), punch.alias("punch"))
        for is_added, punch in punches.items()
    ]
    latest_changes = (
        rename_to_staff_day_keys(audits.filter(is_punch_change()))
        .select(*STAFF_DAY_KEYS, "action_time", "seq", F.inline(F.array(*events)))
        .filter(is_punch(F.col("punch")))
        .groupBy(*STAFF_DAY_KEYS, "punch")
        .agg(
            F.max_by("sets", sort_key).alias("sets"),
            F.max_by("seq", sort_key).alias("change_seq"),
        )
    )
    in_current_version = F.array_contains(F.split("clockings", " "), F.col("punch"))
    problem = F.when(F.col("sets"), "not_added").otherwise("not_removed")
    return (
        latest_changes.join(get_current_versions(clockings), list(STAFF_DAY_KEYS))
        .filter(F.col("sets") != in_current_version)
        .select(*STAFF_DAY_KEYS, "punch", problem.alias("problem"), "change_seq")
    )


def unapplied_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_audit_mismatches`` on the audit and clock histories in ``data_dir``."""
    dataset = Dataset(spark, data_dir)
    return find_audit_mismatches(dataset.audits, dataset.clockings)


def find_buddy_punching_pairs(clockings: DataFrame) -> DataFrame:
    """Find pairs of colleagues with identical punches on five or more days, a sign that one clocks in for the other."""
    versions = clockings.dropna(subset=[*STAFF_DAY_KEYS, "organisation_group"])
    pairs = find_frequent_pairs(
        versions.filter(F.col("clockings").contains(" ")),
        owner="staff_no",
        day="work_date",
        traits=["organisation_group", "clockings"],
        min_days=SUSPICIOUS_MATCHING_DAYS,
    )
    return pairs.withColumnsRenamed({"lower": "staff_a", "higher": "staff_b"})


def matching_punch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_buddy_punching_pairs`` on the clock history in ``data_dir``."""
    return find_buddy_punching_pairs(Dataset(spark, data_dir).clockings)
