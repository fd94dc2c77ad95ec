"""Coverage checks that identify records missing from the attendance report and explain why."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.text import as_text, has_text
from shiftledger.operators.joins import join_null_safe, lookup_as_of
from shiftledger.schemas import AUDIT_DAY_KEYS, STAFF_DAY_KEYS
from shiftledger.session import materialize
from shiftledger.sources.dataset import Dataset

BASELINE_WEEKS = 4
MIN_BASELINE_STAFF = 3


def compute_daily_staff_overlap(audits: DataFrame, clockings: DataFrame) -> DataFrame:
    """Count, per work day, the staff included in the report and those excluded for lacking an audit or a clocking."""
    combined = clockings.select(
        *STAFF_DAY_KEYS, F.lit(True).alias("is_clocking")
    ).union(audits.select(*AUDIT_DAY_KEYS, F.lit(False)))
    staff_days = combined.groupBy(*STAFF_DAY_KEYS).agg(
        F.count_if("is_clocking").alias("clock_rows"),
        F.count_if(~F.col("is_clocking")).alias("audit_rows"),
    )
    has_id = F.col("staff_no").isNotNull()
    has_clocking = F.col("clock_rows") > 0
    has_audit = F.col("audit_rows") > 0

    def count_null_id_rows(count_col: str) -> Column:
        return F.sum(F.when(has_id, 0).otherwise(F.col(count_col))).alias(
            f"unnumbered_{count_col}"
        )

    return (
        staff_days.dropna(subset="work_date")
        .groupBy("work_date")
        .agg(
            F.count_if(has_id & has_clocking & has_audit).alias("matched_staff"),
            F.count_if(has_id & ~has_audit).alias("clock_only_staff"),
            F.count_if(has_id & ~has_clocking).alias("audit_only_staff"),
            count_null_id_rows("clock_rows"),
            count_null_id_rows("audit_rows"),
        )
    )


def reconcile_staff_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_daily_staff_overlap`` on the audit and clock histories in ``data_dir``."""
    dataset = Dataset(spark, data_dir)
    return compute_daily_staff_overlap(dataset.audits, dataset.clockings)


def find_unmatched_audits(audits: DataFrame, clockings: DataFrame) -> DataFrame:
    """Return audit rows excluded from the report, with the reason and the employee's nearest clocked date."""
    audits = audits.select("seq", *AUDIT_DAY_KEYS)
    clocked_days = (
        clockings.select(*STAFF_DAY_KEYS).toDF(*AUDIT_DAY_KEYS).dropna().distinct()
    )
    joined = join_null_safe(
        audits, lookup_as_of(audits, clocked_days, *AUDIT_DAY_KEYS), AUDIT_DAY_KEYS
    )

    day = F.col("item_date")
    before = F.col("before.item_date")
    after = F.col("after.item_date")
    nearest_day = F.when(
        F.datediff(after, day) < F.datediff(day, before), after
    ).otherwise(F.coalesce(before, after))
    reason = (
        F.when(F.col("cascade_id").isNull() | day.isNull(), "no_key")
        .when(nearest_day.isNull(), "unknown_staff")
        .otherwise("no_clocking_that_day")
    )
    unmatched = joined.filter(before.isNull() | (before < day))
    return unmatched.select(
        "seq",
        *AUDIT_DAY_KEYS,
        reason.alias("reason"),
        nearest_day.alias("nearest_work_date"),
    )


def audits_missing_from_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_unmatched_audits`` on the audit and clock histories in ``data_dir``."""
    dataset = Dataset(spark, data_dir)
    return find_unmatched_audits(dataset.audits, dataset.clockings)


def find_low_headcount_days(
    clockings: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Find days when an organisation group's headcount is unusually low, e.g. after a lost export or reader failure.

    The baseline, ``usual_staff``, is the minimum headcount on the same weekday over the previous four weeks. A day is
    flagged, even if it has no rows, when its baseline is at least three and its headcount is below half the baseline.
    Days after ``as_of`` are excluded. It defaults to the last day on which any group reached at least half its
    baseline, so a mistyped year cannot shift the cutoff.
    """
    staff_days = clockings.select("organisation_group", *STAFF_DAY_KEYS).dropna()
    weeks_later = F.col("weeks_later")
    staff = F.col("staff")
    headcounts = materialize(
        staff_days.groupBy("organisation_group", "work_date")
        .agg(F.count_distinct("staff_no").alias("staff"))
        .withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
        )
        .groupBy(
            "organisation_group",
            F.date_add("work_date", 7 * weeks_later).alias("work_date"),
        )
        .agg(
            F.sum(F.when(weeks_later == 0, staff).otherwise(0)).alias("staff_count"),
            F.when(
                F.count_if(weeks_later > 0) == BASELINE_WEEKS,
                F.min(F.when(weeks_later > 0, staff)),
            ).alias("usual"),
        )
    )
    is_low_headcount = 2 * F.col("staff_count") < F.col("usual")
    as_of = (
        as_of or headcounts.filter(~is_low_headcount).agg(F.max("work_date")).first()[0]
    )
    is_flagged = (
        is_low_headcount
        & (F.col("usual") >= MIN_BASELINE_STAFF)
        & (F.col("work_date") <= F.lit(as_of))
    )
    return headcounts.filter(is_flagged).withColumnRenamed("usual", "usual_staff")


def suspected_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_low_headcount_days`` on the clock history in ``data_dir``."""
    return find_low_headcount_days(Dataset(spark, data_dir).clockings)


def find_manager_path_issues(
    clockings: DataFrame, manager_paths: DataFrame
) -> DataFrame:
    """Find staff with a missing or ambiguous line-manager path, for the lookup table's owners to fix."""
    staff = (
        clockings.dropna(subset="staff_no")
        .groupBy("staff_no")
        .agg(F.count_distinct("work_date").alias("days_affected"))
        .withColumn("employee_id", as_text(F.col("staff_no")))
    )
    path_stats = (
        manager_paths.select("employee_id", "lm_path")
        .distinct()
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("path_count"),
            F.bool_or(has_text("lm_path")).alias("has_path"),
        )
    )
    normalized_id = F.ltrim(F.trim("employee_id"), F.lit("0"))
    lookup_ids = manager_paths.select(
        normalized_id.alias("employee_id"), F.lit(True).alias("has_similar")
    ).distinct()
    problem = (
        F.when(F.col("path_count") > 1, "several_paths")
        .when(F.col("path_count") == 1, F.when(~F.col("has_path"), "blank_path"))
        .when(F.col("has_similar"), "misspelt_id")
        .otherwise("absent")
    )
    return (
        staff.join(path_stats, "employee_id", "left")
        .join(lookup_ids, "employee_id", "left")
        .fillna({"path_count": 0})
        .select("staff_no", problem.alias("problem"), "path_count", "days_affected")
        .dropna(subset="problem")
    )


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_manager_path_issues`` on the clock history and manager lookup in ``data_dir``."""
    dataset = Dataset(spark, data_dir)
    return find_manager_path_issues(dataset.clockings, dataset.manager_paths)
