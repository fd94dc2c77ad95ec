"""Predict which newly reported staff days will need a punch change, so that managers can check those first.

The logistic regression uses only features available when a day is first reported: its punch pattern, the
deviation from the person's usual start time, the words of its comment, its groups and its weekday.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.punches import (
    minute_of_day,
    piece_count,
    wrap_minute_difference,
    valid_punches,
)
from shiftledger.functions.text import words
from shiftledger.models.quality import compute_roc_auc, record_metrics
from shiftledger.operators.staff_days import mark_changed_days
from shiftledger.schemas import STAFF_DAY_KEYS
from shiftledger.session import materialize
from shiftledger.sources.dataset import Dataset

FIRST_SCORED_DAY = date(2025, 2, 1)

_NUM_HASHED_FEATURES = 2**13
_USUAL_PUNCHES = 6


@dataclass(frozen=True)
class ChangeModel:
    """A fitted classifier and the per-person ``usual_start`` needed to compute its features."""

    classifier: PipelineModel
    habits: DataFrame

    @classmethod
    def fit(cls, staff_days: DataFrame) -> ChangeModel:
        """Train on rows from ``get_first_versions`` that have a ``changed`` label."""
        usual_starts = materialize(
            staff_days.groupBy("staff_no").agg(F.median("start").alias("usual_start"))
        )
        examples = (
            _with_features(staff_days, usual_starts)
            .groupBy("traits", F.col("changed").cast("double").alias("label"))
            .count()
        )
        # One featureless example per class acts as a prior and allows fitting when there is no history.
        prior = staff_days.sparkSession.range(2).select(
            F.array().cast("array<string>"), F.col("id").cast("double"), F.lit(1)
        )
        hashing_tf = HashingTF(
            inputCol="traits",
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
            binary=True,
        )
        regression = LogisticRegression(weightCol="count", regParam=0.01, maxIter=20)
        classifier = regression.fit(
            hashing_tf.transform(materialize(examples.union(prior)))
        )
        return cls(PipelineModel([hashing_tf, classifier]), usual_starts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChangeModel:
        """Load a model written by ``save``."""
        return cls(
            PipelineModel.load(f"{path}/classifier"),
            spark.read.parquet(f"{path}/habits"),
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already contain one."""
        self.classifier.save(f"{path}/classifier")
        self.habits.write.parquet(f"{path}/habits")

    def score(self, staff_days: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of a change, to rows from ``get_first_versions``."""
        predictions = self.classifier.transform(_with_features(staff_days, self.habits))
        return predictions.select(
            *staff_days.columns, vector_to_array(F.col("probability"))[1].alias("score")
        )


def get_first_versions(clockings: DataFrame) -> DataFrame:
    """Return the first version of each staff day, with the minute of its first punch as ``start``."""
    payload = F.struct(
        "organisation_group", "payroll_group", "clockings", "comment_text"
    )
    staff_days = (
        clockings.dropna(subset=STAFF_DAY_KEYS)
        .groupBy(*STAFF_DAY_KEYS)
        .agg(F.min_by(payload, "seq").alias("first"))
    )
    start = minute_of_day(F.get(valid_punches("first.clockings"), 0))
    return staff_days.select(*STAFF_DAY_KEYS, "first.*", start.alias("start"))


def _with_features(staff_days: DataFrame, usual_starts: DataFrame) -> DataFrame:
    punch_text = F.coalesce("clockings", F.lit(""))
    punch_count = F.size(valid_punches(punch_text))
    lateness = wrap_minute_difference(F.col("start") - F.col("usual_start"))

    def make_feature(name: str, *values: Column) -> Column:
        return F.concat_ws(
            "=", F.lit(name), *(value.cast("string") for value in values)
        )

    features = F.array(
        make_feature(
            "punches",
            F.least(punch_count, punch_count % 2 + _USUAL_PUNCHES),
            piece_count(punch_text) > punch_count,
        ),
        make_feature(
            "lateness", F.signum(lateness) * F.floor(F.log2(F.abs(lateness) + 1))
        ),
        make_feature("group", F.col("organisation_group")),
        make_feature("payroll", F.col("payroll_group")),
        make_feature("weekday", F.weekday("work_date")),
    )
    comment_words = words(F.coalesce("comment_text", F.lit("")))
    return staff_days.join(usual_starts, "staff_no", "left").withColumn(
        "traits", F.concat(features, comment_words)
    )


def predict_changed_days(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on staff days before ``first_scored_day``, save the model, and score all days from that date onwards."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store()
    staff_days = materialize(
        mark_changed_days(get_first_versions(dataset.clockings), dataset.audits)
    )
    is_training = F.col("work_date") < F.lit(first_scored_day)

    model_path = store.path("models/changed_days")
    ChangeModel.fit(staff_days.filter(is_training)).save(model_path)
    model = ChangeModel.load(spark, model_path)
    scored = materialize(
        model.score(staff_days.filter(~is_training)).select(
            *STAFF_DAY_KEYS, "changed", "score"
        )
    )
    record_metrics(store, "changed_days", compute_roc_auc(scored, "changed", "score"))
    return scored
