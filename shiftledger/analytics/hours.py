"""Working time metrics computed from the latest punches of each staff day.

Rows are aggregated to staff days before any window function is applied, so the size of a per-employee window
partition is bounded by the date range, even for a badge shared by thousands of people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.feeds import CLOCKINGS
from shiftledger.functions.dates import timestamp_at_minute, fiscal_columns, fiscal_year
from shiftledger.functions.punches import (
    MINUTES_PER_DAY,
    breaks,
    total_minutes,
    worked_minutes,
)
from shiftledger.functions.text import has_text
from shiftledger.operators.dedup import get_distinct_new_rows
from shiftledger.operators.staff_days import (
    get_current_versions,
    get_versions_with_punches,
    get_work_intervals,
    get_worked_days,
)
from shiftledger.plans.load import inspect_batch, read_stored_staff_days
from shiftledger.schemas import FISCAL_WEEK_COLUMNS, STAFF_DAY_KEYS
from shiftledger.session import get_parallelism
from shiftledger.sources.dataset import Dataset

STANDARD_WEEK_MINUTES = 40 * 60
WEEKLY_LIMIT_MINUTES = 48 * 60
AVERAGING_WEEKS = 17
MINIMUM_REST_MINUTES = 11 * 60
BREAK_DUE_AFTER_MINUTES = 6 * 60
MINIMUM_BREAK_MINUTES = 20

# A work interval is small in a shuffle but explodes into many hourly rows, which Spark cannot estimate in advance.
CLOCKINGS_PER_TASK = 250_000

# Premium pay periods as (first start since the Unix epoch, duration, repeat interval), all in minutes.
PREMIUM_PERIODS = {
    "night_minutes": (23 * 60, 7 * 60, MINUTES_PER_DAY),
    "weekend_minutes": (2 * MINUTES_PER_DAY, 2 * MINUTES_PER_DAY, 7 * MINUTES_PER_DAY),
}


def build_timesheet(clockings: DataFrame) -> DataFrame:
    """Return the first punch, last punch, worked minutes and break minutes for each staff day."""
    work_date = F.col("work_date")
    return get_worked_days(clockings).select(
        *STAFF_DAY_KEYS,
        "punch_count",
        timestamp_at_minute(work_date, F.col("first_offset")).alias("first_punch"),
        timestamp_at_minute(work_date, F.col("last_offset")).alias("last_punch"),
        worked_minutes("steps").alias("worked_minutes"),
        total_minutes(breaks("steps")).alias("break_minutes"),
    )


def daily_worked_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_timesheet`` on the clock history in ``data_dir``."""
    return build_timesheet(Dataset(spark, data_dir).clockings)


def payroll_weeks(clockings: DataFrame) -> DataFrame:
    """Aggregate worked minutes, overtime and days with unpaired punches per employee and fiscal week."""
    weekly_minutes = F.sum(worked_minutes("steps"))
    return (
        get_worked_days(clockings)
        .withColumns(fiscal_columns("work_date"))
        .groupBy("staff_no", *FISCAL_WEEK_COLUMNS)
        .agg(
            weekly_minutes.alias("worked_minutes"),
            F.greatest(weekly_minutes - STANDARD_WEEK_MINUTES, F.lit(0)).alias(
                "overtime_minutes"
            ),
            F.count("*").alias("days_clocked"),
            F.count_if(~F.col("complete")).alias("incomplete_days"),
        )
    )


def weekly_payroll_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``payroll_weeks`` on the clock history in ``data_dir``."""
    return payroll_weeks(Dataset(spark, data_dir).clockings)


def compute_pay_corrections(clockings: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute how the cleaned ``incoming`` rows change worked minutes on days that already have punches.

    Returns one payroll adjustment per employee and fiscal week with a changed day. Redelivered rows have no effect.
    """

    def get_daily_minutes(versions: DataFrame, output_col: str) -> DataFrame:
        return get_current_versions(versions).select(
            *STAFF_DAY_KEYS, worked_minutes("steps").alias(output_col)
        )

    corrections = get_distinct_new_rows(
        get_versions_with_punches(incoming), get_versions_with_punches(clockings)
    )
    return (
        get_daily_minutes(clockings, "before")
        .join(get_daily_minutes(corrections, "after"), list(STAFF_DAY_KEYS))
        .filter("before != after")
        .withColumns(fiscal_columns("work_date"))
        .groupBy("staff_no", *FISCAL_WEEK_COLUMNS)
        .agg(
            F.count("*").alias("days_altered"),
            F.sum("before").alias("minutes_before"),
            F.sum("after").alias("minutes_after"),
            (F.sum("after") - F.sum("before")).alias("minutes_owed"),
        )
    )


def payroll_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_pay_corrections`` on the clock history and incoming clock export in ``data_dir``."""
    dataset = Dataset(spark, data_dir)
    batch = inspect_batch(CLOCKINGS, dataset.export(CLOCKINGS))
    return compute_pay_corrections(
        read_stored_staff_days(dataset.clockings, batch), batch.cleaned
    )


def compute_rolling_averages(clockings: DataFrame) -> DataFrame:
    """Compute each employee's average weekly minutes over a rolling 17 calendar weeks, flagging those over 48 hours.

    Weeks off count as zero minutes. Weeks before the employee's first worked week are excluded.
    """
    weekly_totals = (
        get_worked_days(clockings)
        .groupBy("staff_no", F.trunc("work_date", "week").alias("week_start"))
        .agg(F.sum(worked_minutes("steps")).alias("worked_minutes"))
    )
    window = Window.partitionBy("staff_no").orderBy(F.unix_date("week_start"))
    weeks_employed = (
        F.floor(F.datediff("week_start", F.min("week_start").over(window)) / 7) + 1
    )
    rolling_totals = weekly_totals.withColumns(
        {
            "period_weeks": F.least(weeks_employed, F.lit(AVERAGING_WEEKS)),
            "period_minutes": F.sum("worked_minutes").over(
                window.rangeBetween(-7 * (AVERAGING_WEEKS - 1), 0)
            ),
        }
    )
    minutes = F.col("period_minutes")
    num_weeks = F.col("period_weeks")
    return rolling_totals.withColumns(
        {
            "average_minutes": minutes / num_weeks,
            "over_limit": minutes > WEEKLY_LIMIT_MINUTES * num_weeks,
        }
    )


def rolling_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_rolling_averages`` on the clock history in ``data_dir``."""
    return compute_rolling_averages(Dataset(spark, data_dir).clockings)


def compute_staffing_levels(clockings: DataFrame) -> DataFrame:
    """Compute the clocked-in headcount and staff minutes per organisation group and clock hour.

    Each work interval is tagged with the last hour covered by the employee's earlier intervals. Headcount is then
    a plain sum, avoiding a distinct count that would shuffle every hourly row. Intervals are repartitioned by group
    and calendar day before being exploded into hours, and the partition count scales with the history, so each
    task's aggregation state stays small.
    """
    start = F.col("start")
    end = F.col("end")
    day = F.col("day")
    hour = F.col("hour")
    first_hour = F.floor(start / 60)
    last_hour = F.floor((end - 1) / 60)
    hours_of_day = F.sequence(
        F.greatest(first_hour, day * 24), F.least(last_hour, day * 24 + 23)
    )
    num_partitions = max(
        get_parallelism(clockings.sparkSession), clockings.count() // CLOCKINGS_PER_TASK
    )
    window = Window.partitionBy("staff_no", "organisation_group").orderBy(start)
    hourly_rows = (
        get_work_intervals(clockings)
        .repartition(num_partitions, "staff_no", "organisation_group")
        .withColumn(
            "counted_until",
            F.max(last_hour).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "day",
            F.explode(F.sequence(F.floor(first_hour / 24), F.floor(last_hour / 24))),
        )
        .repartition(num_partitions, "organisation_group", "day")
        .withColumn("hour", F.explode(hours_of_day))
    )
    totals = hourly_rows.groupBy("organisation_group", "day", "hour").agg(
        F.count_if(
            F.col("counted_until").isNull() | (hour > F.col("counted_until"))
        ).alias("staff_count"),
        F.sum(F.least(end, hour * 60 + 60) - F.greatest(start, hour * 60)).alias(
            "staff_minutes"
        ),
    )
    hour_start = timestamp_at_minute(
        F.date_from_unix_date(F.floor(hour / 24)), F.pmod(hour, 24) * 60
    )
    return totals.select(
        "organisation_group",
        hour_start.alias("hour_start"),
        "staff_count",
        "staff_minutes",
    )


def hourly_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_staffing_levels`` on the clock history in ``data_dir``."""
    return compute_staffing_levels(Dataset(spark, data_dir).clockings)


def compute_premium_minutes(clockings: DataFrame) -> DataFrame:
    """Compute night (23:00 to 06:00) and weekend premium minutes per employee and fiscal week.

    Weekend nights count toward both totals. Weeks without premium minutes are excluded.
    """

    def sum_overlap_minutes(offset: int, duration: int, cycle_length: int) -> Column:
        def cumulative_minutes(time_col: str) -> Column:
            elapsed = F.col(time_col) - offset
            return F.floor(elapsed / cycle_length) * duration + F.least(
                F.pmod(elapsed, cycle_length), F.lit(duration)
            )

        return F.sum(cumulative_minutes("end") - cumulative_minutes("start"))

    return (
        get_work_intervals(clockings)
        .withColumns(fiscal_columns("work_date"))
        .groupBy("staff_no", *FISCAL_WEEK_COLUMNS)
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("worked_minutes"),
            *(
                sum_overlap_minutes(*period).alias(name)
                for name, period in PREMIUM_PERIODS.items()
            ),
        )
        .filter(F.greatest(*PREMIUM_PERIODS) > 0)
    )


def unsocial_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_premium_minutes`` on the clock history in ``data_dir``."""
    return compute_premium_minutes(Dataset(spark, data_dir).clockings)


def find_days_without_break(clockings: DataFrame) -> DataFrame:
    """Find staff days with fully paired punches, over six hours worked and no break of at least 20 minutes.

    Many employees never clock their breaks, so only those who do on most of their days over six hours are included.
    """
    days = (
        get_worked_days(clockings)
        .filter("complete")
        .select(
            *STAFF_DAY_KEYS,
            worked_minutes("steps").alias("worked_minutes"),
            F.coalesce(F.array_max(breaks("steps")), F.lit(0)).alias("longest_break"),
        )
    )
    missed = F.when(
        F.col("worked_minutes") > BREAK_DUE_AFTER_MINUTES,
        F.col("longest_break") < MINIMUM_BREAK_MINUTES,
    )
    missed_rate = F.avg(missed.cast("int")).over(Window.partitionBy("staff_no"))
    return (
        days.withColumn("is_listed", missed & (missed_rate < 0.5))
        .filter("is_listed")
        .drop("is_listed")
    )


def missed_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_days_without_break`` on the clock history in ``data_dir``."""
    return find_days_without_break(Dataset(spark, data_dir).clockings)


def find_short_rests(clockings: DataFrame) -> DataFrame:
    """Find shifts that started less than 11 hours after the known end of the employee's previous shift."""
    window = Window.partitionBy("staff_no").orderBy("work_date")
    previous_day = F.lag("work_date").over(window)
    previous_end = F.lag(F.when(F.col("complete"), F.col("last_offset"))).over(window)
    days_apart = F.datediff("work_date", previous_day).cast("bigint")
    rest_periods = get_worked_days(clockings).select(
        *STAFF_DAY_KEYS,
        previous_day.alias("previous_work_date"),
        (days_apart * MINUTES_PER_DAY + F.col("first_offset") - previous_end).alias(
            "rest_minutes"
        ),
    )
    return rest_periods.filter(F.col("rest_minutes") < MINIMUM_REST_MINUTES)


def short_rest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_short_rests`` on the clock history in ``data_dir``."""
    return find_short_rests(Dataset(spark, data_dir).clockings)


def compute_streaks(clockings: DataFrame) -> DataFrame:
    """Compute each employee's streaks of consecutive days attended and the number of days off before each streak."""
    attended_days = (
        get_versions_with_punches(clockings).select(*STAFF_DAY_KEYS).distinct()
    )
    window = Window.partitionBy("staff_no").orderBy("work_date")
    streak_days = attended_days.withColumns(
        {
            # Gaps and islands: the date minus the row number is constant within a streak.
            "run": F.unix_date("work_date") - F.row_number().over(window),
            "days_off": F.datediff("work_date", F.lag("work_date").over(window)).cast(
                "bigint"
            )
            - 1,
        }
    )
    streaks = streak_days.groupBy("staff_no", "run").agg(
        F.min("work_date").alias("first_day"),
        F.max("work_date").alias("last_day"),
        F.count("*").alias("streak_days"),
        F.min_by("days_off", "work_date").alias("days_off_before"),
    )
    return streaks.drop("run")


def attendance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_streaks`` on the clock history in ``data_dir``."""
    return compute_streaks(Dataset(spark, data_dir).clockings)


def compute_bradford_factors(clockings: DataFrame) -> DataFrame:
    """Compute absences and the Bradford factor (spells squared times absent days) per employee and fiscal year.

    An absence is a recorded staff day with no clockings in any version. A spell continues across days with no record
    until the employee attends again or the year ends. Many short spells score much higher than one long spell.
    """
    staff_days = (
        clockings.dropna(subset=STAFF_DAY_KEYS)
        .groupBy(*STAFF_DAY_KEYS)
        .agg(F.bool_and(~has_text("clockings")).alias("absent"))
        .withColumn("financial_year", fiscal_year("work_date"))
    )
    previous_absent = F.lag("absent", default=False).over(
        Window.partitionBy("staff_no", "financial_year").orderBy("work_date")
    )
    spells = F.count_if("opens_spell")
    absent_days = F.count("*")
    return (
        staff_days.withColumn("opens_spell", ~previous_absent)
        .filter("absent")
        .groupBy("staff_no", "financial_year")
        .agg(
            spells.alias("spells"),
            absent_days.alias("absent_days"),
            (spells * spells * absent_days).alias("score"),
        )
    )


def absence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_bradford_factors`` on the clock history in ``data_dir``."""
    return compute_bradford_factors(Dataset(spark, data_dir).clockings)
