"""Rank each actor's weeks by anomaly score to prioritize them for audit.

Each week is described by a few log-scaled counts. An actor's baseline is the mean of their other weeks, shrunk
towards the global mean when they have little history. The score measures how far the counts exceed that baseline,
scaled by the standard deviation of those deviations over all weeks. Below-baseline activity never adds to the score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.functions.dates import fiscal_columns
from shiftledger.functions.punches import is_punch, punch_delta_minutes
from shiftledger.operators.dedup import distinct_rows
from shiftledger.operators.ordering import number_rows
from shiftledger.operators.staff_days import is_punch_change
from shiftledger.schemas import FISCAL_WEEK_COLUMNS, NULL_SENTINEL
from shiftledger.session import materialize
from shiftledger.sources.dataset import Dataset

FEATURE_COLUMNS = (
    "changes",
    "staff_changed",
    "deletes",
    "own_changes",
    "late_changes",
    "hours_moved",
)

# Weight of the global mean in an actor's baseline, in weeks.
_PRIOR_WEEKS = 4
# Floor on the standard deviation, so that one occurrence of a rare event cannot dominate the score.
_MIN_SPREAD = 0.25
_LATE_AFTER_DAYS = 14


def build_weekly_actor_features(audits_df: DataFrame) -> DataFrame:
    """Aggregate punch changes into features per named actor and fiscal week of the change.

    Changes without an action date fall back to the week of their work date.
    """
    changes_df = distinct_rows(
        audits_df.filter(is_punch_change() & ~F.col("actor").isin("", NULL_SENTINEL))
    )
    old, new = F.col("from_value"), F.col("to_value")
    minutes_moved = F.when(
        is_punch(old) & is_punch(new), F.abs(punch_delta_minutes(old, new))
    ).otherwise(0)
    return (
        changes_df.withColumns(fiscal_columns(F.coalesce("action_time", "item_date")))
        .dropna(subset="financial_year")
        .groupBy("actor", *FISCAL_WEEK_COLUMNS)
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("cascade_id").alias("staff_changed"),
            F.count_if(F.col("action_name") == "Delete").alias("deletes"),
            F.count_if(F.col("subject_name") == F.col("actor")).alias("own_changes"),
            F.count_if(F.datediff("action_time", "item_date") > _LATE_AFTER_DAYS).alias(
                "late_changes"
            ),
            (F.sum(minutes_moved) / 60).alias("hours_moved"),
        )
    )


def score_weekly_anomalies(weekly_df: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and ``main_reason``, the top contributing feature (null if the score is zero)."""
    weekly_df = materialize(weekly_df)
    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    global_means = weekly_df.agg(*map(F.avg, log_features)).first()

    # Window partitions stay small: an actor has one row per week regardless of activity.
    actor_window = Window.partitionBy("actor")
    num_other_weeks = F.count("*").over(actor_window) - 1
    deviations = [
        x
        - (F.sum(x).over(actor_window) - x + _PRIOR_WEEKS * (mean or 0))
        / (num_other_weeks + _PRIOR_WEEKS)
        for x, mean in zip(log_features, global_means)
    ]
    deviations_df = weekly_df.withColumn("deviations", F.array(*deviations))
    stddevs = deviations_df.agg(
        *(F.stddev_pop(F.get("deviations", i)) for i in range(len(FEATURE_COLUMNS)))
    ).first()

    scales = F.lit([max(stddev or 0.0, _MIN_SPREAD) for stddev in stddevs])
    excess = F.zip_with(
        "deviations",
        scales,
        lambda deviation, scale: F.greatest(deviation / scale, F.lit(0.0)),
    )
    score = F.round(
        F.sqrt(F.aggregate("excess", F.lit(0.0), lambda acc, x: acc + x * x)), 6
    )
    max_position = F.array_position("excess", F.array_max("excess")).cast("int")
    reason = F.when(score > 0, F.element_at(F.lit(list(FEATURE_COLUMNS)), max_position))
    return deviations_df.withColumn("excess", excess).select(
        *weekly_df.columns, score.alias("anomaly_score"), reason.alias("main_reason")
    )


def unusual_actor_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every actor's weeks by anomaly score, both per actor and overall."""
    scored_df = score_weekly_anomalies(
        build_weekly_actor_features(Dataset(spark, data_dir).audits)
    )
    sort_order = [F.desc("anomaly_score"), "actor", *FISCAL_WEEK_COLUMNS]
    actor_rank = F.row_number().over(
        Window.partitionBy("actor").orderBy("overall_rank")
    )
    return number_rows(scored_df, sort_order, "overall_rank").withColumn(
        "actor_rank", actor_rank.cast("bigint")
    )
