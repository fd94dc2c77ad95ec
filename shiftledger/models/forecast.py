"""Daily attendance forecasts for each organisation group.

Attendance follows the weekly rota and drifts slowly, so each weekday is forecast by exponential smoothing of
that weekday's history. This takes one weighted sum per group and weekday, regardless of the number of groups.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.models.quality import compute_mae, record_metrics
from shiftledger.operators.staff_days import get_versions_with_punches
from shiftledger.session import materialize
from shiftledger.sources.dataset import Dataset

FIRST_FORECAST_DAY = date(2025, 3, 31)
FORECAST_DAYS = 28

# Weight of each week relative to the following week.
_WEEKLY_DECAY = 0.75
_BASELINE_DAYS = 56


def compute_daily_attendance(clockings: DataFrame) -> DataFrame:
    """Count distinct staff with punches per group and day as ``actual_staff``, omitting days without punches."""
    punched = get_versions_with_punches(clockings).dropna(subset="organisation_group")
    return punched.groupBy("organisation_group", "work_date").agg(
        F.count_distinct("staff_no").alias("actual_staff")
    )


def forecast_attendance(
    attendance: DataFrame, first_day: date, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast ``predicted_staff`` per group and day starting at ``first_day``, using only earlier days.

    ``baseline_staff`` is the group's unweighted mean over the last eight weeks.
    """
    age_days = F.datediff(F.lit(first_day), "work_date")
    staff = F.col("actual_staff")
    weighted = staff * F.pow(_WEEKLY_DECAY, F.floor((age_days - 1) / 7))
    weekday_sums = [
        F.sum(F.when(F.weekday("work_date") == weekday, weighted).otherwise(0))
        for weekday in range(7)
    ]
    group_stats = (
        attendance.filter(age_days > 0)
        .groupBy("organisation_group")
        .agg(
            F.array(*weekday_sums).alias("weighted_staff"),
            F.max(age_days).alias("days_known"),
            (
                F.sum(F.when(age_days <= _BASELINE_DAYS, staff).otherwise(0))
                / _BASELINE_DAYS
            ).alias("baseline_staff"),
        )
    )
    forecast_dates = F.sequence(
        F.lit(first_day), F.lit(first_day + timedelta(days=horizon_days - 1))
    )
    # Missing days count as zero, so the total weight covers every occurrence of the weekday since the group began.
    history_weeks = F.greatest(
        F.floor((F.col("days_known") + F.pmod(-age_days, 7)) / 7), F.lit(1)
    )
    total_weight = (1 - F.pow(_WEEKLY_DECAY, history_weeks)) / (1 - _WEEKLY_DECAY)
    predicted = (F.get("weighted_staff", F.weekday("work_date")) / total_weight).alias(
        "predicted_staff"
    )
    forecast_rows = group_stats.withColumn("work_date", F.explode(forecast_dates))
    return forecast_rows.select(
        "organisation_group", "work_date", predicted, "baseline_staff"
    )


def forecast_group_attendance(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast each group's daily attendance four weeks ahead and join it with the actuals."""
    dataset = Dataset(spark, data_dir)
    attendance = materialize(compute_daily_attendance(dataset.clockings))
    forecast = forecast_attendance(attendance, first_day)
    comparison = forecast.join(
        attendance, ["organisation_group", "work_date"], "left"
    ).fillna({"actual_staff": 0})
    metrics = compute_mae(
        comparison, "actual_staff", "predicted_staff", "baseline_staff"
    )
    record_metrics(dataset.new_store(), "attendance_forecast", metrics)
    return comparison.select(
        "organisation_group", "work_date", "actual_staff", "predicted_staff"
    )
