"""Compute and record model evaluation metrics on held-out days."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.sources.store import Store

log = logging.getLogger(__name__)

_SCORE_DECIMALS = 4


def compute_mae(
    scored: DataFrame, actual_col: str, prediction_col: str, baseline_col: str
) -> dict:
    """Compute the mean absolute error of a model and its baseline over rows with a non-null actual value."""
    metrics = scored.agg(
        F.count(actual_col).alias("rows"),
        F.avg(F.abs(F.col(actual_col) - F.col(prediction_col))).alias("model_error"),
        F.avg(F.abs(F.col(actual_col) - F.col(baseline_col))).alias("baseline_error"),
    )
    return metrics.first().asDict()


def compute_roc_auc(scored: DataFrame, label_col: str, score_col: str) -> dict:
    """Compute the area under the ROC curve, counting ties as half. The AUC is None if either class is missing.

    Uses a histogram of the scores, which lie between 0 and 1, to avoid sorting the rows.
    """
    histogram = scored.groupBy(F.round(score_col, _SCORE_DECIMALS)).agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {
        "rows": positives + negatives,
        "positives": positives,
        "area_under_roc": auc,
    }


def record_metrics(store: Store, model_name: str, metrics: dict) -> None:
    """Log a model's metrics and overwrite the store's ``<model_name>_quality`` table with them."""
    log.info("Quality of %s: %s", model_name, metrics)
    store.table(f"{model_name}_quality").replace(
        store.spark.range(1).select(
            *(
                F.lit(value).cast("double").alias(name)
                for name, value in metrics.items()
            )
        )
    )
