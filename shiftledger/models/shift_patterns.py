"""Cluster staff into shift patterns, such as early, day and night shifts."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.punches import MINUTES_PER_DAY
from shiftledger.models.clustering import with_clusters
from shiftledger.models.shift_length import STANDARD_SHIFT_MINUTES
from shiftledger.operators.staff_days import get_worked_days
from shiftledger.session import materialize
from shiftledger.sources.dataset import Dataset

NUM_SHIFT_PATTERNS = 5


def build_shift_features(clockings_df: DataFrame) -> DataFrame:
    """Compute each staff member's mean start time (cyclically encoded, so 23:50 is near 00:10) and mean span."""
    angle = F.col("first_offset") * (math.tau / MINUTES_PER_DAY)
    return (
        get_worked_days(clockings_df)
        .filter("complete")
        .groupBy("staff_no")
        .agg(
            F.round(F.avg(F.cos(angle)), 6).alias("start_cos"),
            F.round(F.avg(F.sin(angle)), 6).alias("start_sin"),
            (
                F.avg(F.col("last_offset") - F.col("first_offset"))
                / STANDARD_SHIFT_MINUTES
            ).alias("span_ratio"),
        )
    )


def shift_pattern_clusters(
    spark: SparkSession, data_dir: str, patterns: int = NUM_SHIFT_PATTERNS
) -> DataFrame:
    """Cluster staff with at least one complete day by start time and shift duration."""
    staff_features_df = build_shift_features(Dataset(spark, data_dir).clockings)
    feature_vector = array_to_vector(F.array("start_cos", "start_sin", "span_ratio"))
    vectors_df = materialize(staff_features_df.withColumn("features", feature_vector))
    return with_clusters(vectors_df, patterns, "cluster_id").drop("features")
