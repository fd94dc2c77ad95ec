"""Punch change analytics: activity by actor, edit sizes, delays and approvals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.functions.aggregates import (
    concat_all,
    collect_sorted,
    recency_sort_key,
)
from shiftledger.functions.dates import fiscal_columns, fiscal_year, fiscal_year_end
from shiftledger.functions.punches import is_punch, punch_delta_minutes
from shiftledger.operators.dedup import distinct_rows
from shiftledger.operators.joins import join_null_safe
from shiftledger.operators.ordering import number_rows
from shiftledger.operators.staff_days import is_punch_change, mark_changed_days
from shiftledger.schemas import (
    AUDIT_DAY_KEYS,
    FISCAL_WEEK_COLUMNS,
    NULL_SENTINEL,
    STAFF_DAY_KEYS,
)
from shiftledger.sources.dataset import Dataset

TOP_EDITED_PER_GROUP = 5
REVIEW_SAMPLE_INTERVAL = 20

_COUNTED_ACTIONS = {
    "adds": "Add",
    "edits": "Edit",
    "deletes": "Delete",
    "approvals": "Approve",
}


def summarize_weekly_activity(audits: DataFrame) -> DataFrame:
    """Count each actor's actions by type and fiscal week, including changes to their own punches."""
    action = F.col("action_name")
    return (
        distinct_rows(audits.dropna(subset="item_date"))
        .withColumns(fiscal_columns("item_date"))
        .groupBy("actor", *FISCAL_WEEK_COLUMNS)
        .agg(
            *(
                F.count_if(action == name).alias(column)
                for column, name in _COUNTED_ACTIONS.items()
            ),
            (F.count("*") - F.count_if(action.isin(*_COUNTED_ACTIONS.values()))).alias(
                "other_actions"
            ),
            F.count_distinct("cascade_id").alias("staff_count"),
            F.count_if(
                is_punch_change() & (F.col("subject_name") == F.col("actor"))
            ).alias("own_changes"),
        )
    )


def actor_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``summarize_weekly_activity`` on the audit history in ``data_dir``."""
    return summarize_weekly_activity(Dataset(spark, data_dir).audits)


def compute_edit_delays(audits: DataFrame) -> DataFrame:
    """Summarize the delay in days between a work day and its punch changes, per week and action type.

    Percentiles are exact. They are computed from a histogram of delays, which avoids sorting each week's rows.
    """
    changes = audits.filter(is_punch_change()).dropna(
        subset=["item_date", "action_time"]
    )
    week_start = F.trunc("item_date", "week").alias("week_start")
    delay_days = F.datediff("action_time", "item_date").cast("bigint").alias("delay")
    histogram = (
        distinct_rows(changes).groupBy(week_start, "action_name", delay_days).count()
    )

    window = Window.partitionBy("week_start", "action_name")
    delay, count = F.col("delay"), F.col("count")
    cdf = histogram.withColumns(
        {
            "reached": F.sum(count).over(window.orderBy(delay)),
            "all": F.sum(count).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("all") * percent, delay))

    return cdf.groupBy("week_start", "action_name").agg(
        F.sum(count).alias("changes"),
        (F.sum(delay * count) / F.sum(count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max(delay).alias("max_days"),
        F.sum(F.when(delay > 7, count).otherwise(0)).alias("over_a_week"),
    )


def edit_delay_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_edit_delays`` on the audit history in ``data_dir``."""
    return compute_edit_delays(Dataset(spark, data_dir).audits)


def late_changes(audits: DataFrame) -> DataFrame:
    """Summarize punch changes made after fiscal year end, per employee and year, for payroll corrections."""
    work_date = F.col("item_date")
    days_late = F.datediff("action_time", fiscal_year_end(work_date)).cast("bigint")
    late_audits = audits.dropna(subset="cascade_id").filter(
        is_punch_change() & (days_late > 0)
    )
    return (
        distinct_rows(late_audits)
        .groupBy("cascade_id", fiscal_year(work_date).alias("financial_year"))
        .agg(
            F.count("*").alias("late_changes"),
            F.count_distinct(work_date).alias("work_days"),
            F.count_distinct("actor").alias("actor_count"),
            F.max(days_late).alias("max_days_late"),
        )
    )


def changes_after_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``late_changes`` on the audit history in ``data_dir``."""
    return late_changes(Dataset(spark, data_dir).audits)


def find_unapproved_days(audits: DataFrame) -> DataFrame:
    """Find staff days whose latest punch change was not followed by an approval."""
    sort_key = F.struct("action_time", "seq")
    staff_days = (
        audits.dropna(subset=AUDIT_DAY_KEYS)
        .filter(is_punch_change() | (F.col("action_name") == "Approve"))
        .groupBy(*AUDIT_DAY_KEYS)
        .agg(
            F.max_by(
                F.struct("seq", "actor", "action_time", "action_name"), sort_key
            ).alias("last"),
            F.bool_or(F.col("action_name") == "Approve").alias("approved"),
        )
    )
    return staff_days.filter(F.col("last.action_name") != "Approve").select(
        *AUDIT_DAY_KEYS,
        F.col("last.seq").alias("last_change_seq"),
        F.col("last.actor").alias("last_actor"),
        F.col("last.action_time").alias("last_change_day"),
        F.when(F.col("approved"), "changed_after_approval")
        .otherwise("never_approved")
        .alias("status"),
    )


def unapproved_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_unapproved_days`` on the audit history in ``data_dir``."""
    return find_unapproved_days(Dataset(spark, data_dir).audits)


def find_multi_editor_days(audits: DataFrame) -> DataFrame:
    """Find staff days whose punches were changed by two or more actors, listing the most recent actor first."""
    changes = audits.dropna(subset=AUDIT_DAY_KEYS).filter(is_punch_change())
    actor_stats = (
        changes.filter(~F.col("actor").isin("", NULL_SENTINEL))
        .groupBy(*AUDIT_DAY_KEYS, "actor")
        .agg(
            F.min(recency_sort_key(F.col("action_time"), F.col("seq"))).alias(
                "position"
            ),
            F.min("action_time").alias("opened"),
            F.max("action_time").alias("closed"),
        )
    )
    staff_days = actor_stats.groupBy(*AUDIT_DAY_KEYS).agg(
        F.count("*").alias("actor_count"),
        concat_all(collect_sorted("position", "actor")["actor"]).alias("actors"),
        F.datediff(F.max("closed"), F.min("opened")).cast("bigint").alias("days_open"),
    )
    return staff_days.filter("actor_count > 1")


def contested_staff_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_multi_editor_days`` on the audit history in ``data_dir``."""
    return find_multi_editor_days(Dataset(spark, data_dir).audits)


def sum_minutes_moved(audits: DataFrame) -> DataFrame:
    """Sum the minutes by which each actor moved punches earlier or later, per month. A re-saved edit counts once."""
    old_value = F.col("from_value")
    new_value = F.col("to_value")
    edits = audits.filter(
        (F.col("action_name") == "Edit") & is_punch(old_value) & is_punch(new_value)
    )
    delta_minutes = punch_delta_minutes(old_value, new_value)
    return (
        distinct_rows(edits.dropna(subset="item_date").drop("action_time"))
        .groupBy("actor", F.trunc("item_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("edits"),
            F.sum(F.greatest(-delta_minutes, F.lit(0))).alias("minutes_earlier"),
            F.sum(F.greatest(delta_minutes, F.lit(0))).alias("minutes_later"),
            F.max(F.abs(delta_minutes)).alias("largest_move"),
        )
    )


def punch_minutes_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``sum_minutes_moved`` on the audit history in ``data_dir``."""
    return sum_minutes_moved(Dataset(spark, data_dir).audits)


def find_most_edited_staff(audits: DataFrame, clockings: DataFrame) -> DataFrame:
    """Return the top five employees in each organisation group by number of days with punch changes."""
    staff_days = (
        clockings.select("organisation_group", *STAFF_DAY_KEYS).dropna().distinct()
    )
    rank_window = Window.partitionBy("organisation_group").orderBy(
        F.desc("changed_days"), "staff_no"
    )
    return (
        mark_changed_days(staff_days, audits)
        .groupBy("organisation_group", "staff_no")
        .agg(
            F.count_if("changed").alias("changed_days"),
            F.count("*").alias("clocked_days"),
        )
        .filter("changed_days > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= TOP_EDITED_PER_GROUP)
        .select(
            "organisation_group",
            F.col("place").cast("bigint"),
            "staff_no",
            "changed_days",
            "clocked_days",
        )
    )


def top_edited_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_most_edited_staff`` on the audit and clock histories in ``data_dir``."""
    dataset = Dataset(spark, data_dir)
    return find_most_edited_staff(dataset.audits, dataset.clockings)


def sample_changes(audits: DataFrame, seed: int = 0) -> DataFrame:
    """Sample exactly 5% of each actor's punch changes, rounded up. The sample is deterministic for a given seed."""
    changes = distinct_rows(audits.filter(is_punch_change())).select("seq", "actor")
    ranked = number_rows(
        changes, [F.xxhash64(F.lit(seed), "seq"), "seq"], "draw", within=["actor"]
    )
    sample_sizes = ranked.groupBy("actor").agg(
        F.count("*").alias("population"),
        F.ceil(F.count("*") / REVIEW_SAMPLE_INTERVAL).alias("sample_size"),
    )
    return (
        join_null_safe(ranked, sample_sizes, ["actor"], "inner")
        .filter("draw <= sample_size")
        .drop("draw")
    )


def sample_audits_for_review(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Run ``sample_changes`` on the audit history in ``data_dir``."""
    return sample_changes(Dataset(spark, data_dir).audits, seed)
