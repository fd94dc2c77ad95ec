"""Estimate shift duration so that an end time can be proposed when the out punch is missing.

Staff leave at their scheduled time regardless of when they arrived. The model therefore uses the median end time
of shifts with the same start hour, falling back from the staff member to their peer group and then to all staff.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.models.quality import compute_mae, record_metrics
from shiftledger.operators.joins import join_null_safe
from shiftledger.operators.staff_days import get_worked_days
from shiftledger.schemas import STAFF_DAY_KEYS
from shiftledger.session import materialize
from shiftledger.sources.dataset import Dataset

FIRST_ESTIMATED_DAY = date(2025, 2, 1)
STANDARD_SHIFT_MINUTES = 480

# Grouping keys in fallback order (most specific first), and the minimum sample size per group.
_PEER_GROUP_KEYS = (("staff_no",), ("organisation_group", "payroll_group"), ())
_MIN_SHIFTS = 3


def extract_shifts(clockings_df: DataFrame) -> DataFrame:
    """Return each worked day with its ``first_offset`` and, if its punches are complete, its ``span_minutes``."""
    span = F.when(
        F.col("complete"), F.col("last_offset") - F.col("first_offset")
    ).alias("span_minutes")
    return get_worked_days(clockings_df).select(
        *STAFF_DAY_KEYS, "organisation_group", "payroll_group", "first_offset", span
    )


def estimate_spans(train_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` and ``baseline_minutes`` (the median training span) to ``target_df``.

    Exact medians are cheap here because Spark keeps one count per distinct number of minutes.
    """
    start = F.col("first_offset")
    start_hour = F.floor((start + 30) / 60)
    train_df = train_df.dropna(subset="span_minutes").withColumn(
        "start_hour", start_hour
    )
    baseline = train_df.agg(
        F.coalesce(F.median("span_minutes"), F.lit(STANDARD_SHIFT_MINUTES))
    ).first()[0]

    estimates_df = target_df.withColumn("start_hour", start_hour)
    spans = []
    for level, peer_keys in enumerate(_PEER_GROUP_KEYS):
        keys = [*peer_keys, "start_hour"]
        end_col = f"usual_end_{level}"
        median_end = F.when(
            F.count("*") >= _MIN_SHIFTS, F.median(start + F.col("span_minutes"))
        )
        estimates_df = join_null_safe(
            estimates_df, train_df.groupBy(*keys).agg(median_end.alias(end_col)), keys
        )
        spans.append(F.col(end_col) - start)
    predicted = F.greatest(F.coalesce(*spans, F.lit(baseline)), F.lit(0.0))
    return estimates_df.select(
        *target_df.columns,
        predicted.alias("predicted_minutes"),
        F.lit(baseline).alias("baseline_minutes"),
    )


def estimate_missing_out_punch(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_ESTIMATED_DAY
) -> DataFrame:
    """Train on the days before ``first_day`` and estimate the span of every worked day from then on."""
    dataset = Dataset(spark, data_dir)
    shifts_df = materialize(extract_shifts(dataset.clockings))
    is_training = F.col("work_date") < F.lit(first_day)
    estimates_df = materialize(
        estimate_spans(shifts_df.filter(is_training), shifts_df.filter(~is_training))
    )
    metrics = compute_mae(
        estimates_df, "span_minutes", "predicted_minutes", "baseline_minutes"
    )
    record_metrics(dataset.new_store(), "shift_length", metrics)
    return estimates_df.select(*STAFF_DAY_KEYS, "span_minutes", "predicted_minutes")
