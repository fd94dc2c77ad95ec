"""Topic modelling of free-text comments, using latent semantic analysis and clustering.

"Bus was late" and "road closed" share no words, but both co-occur with "rang ahead". Projecting comments onto
the principal components of word co-occurrence brings such comments close, and k-means then groups them.
Word sets are deduplicated before fitting, so a frequent phrase has no more cost or weight than a rare one.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    PCA,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StopWordsRemover,
    VectorSlicer,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.functions.aggregates import concat_all, collect_sorted
from shiftledger.functions.text import words
from shiftledger.models.clustering import with_clusters
from shiftledger.operators.joins import join_null_safe
from shiftledger.schemas import STAFF_DAY_KEYS
from shiftledger.session import materialize
from shiftledger.sources.dataset import Dataset

NUM_TOPICS = 6
NO_TOPIC = {"topic_id": -1, "topic_words": ""}

# Hashing words into buckets keeps the model size fixed and avoids out-of-vocabulary words.
WORD_BUCKETS = 1024

_WORDS_PER_LABEL = 5


def tag_comments(clockings: DataFrame, topics: int = NUM_TOPICS) -> DataFrame:
    """Return the rows that have a comment, adding ``topic_id`` and the topic's most frequent words.

    A comment that has no words, or only stop words, gets topic -1.
    """
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    content_words = F.sort_array(
        F.array_except(words(F.col("comment_text")), stop_words)
    )
    commented = clockings.filter(F.trim("comment_text") != "")
    comments = materialize(
        commented.groupBy("comment_text")
        .count()
        .withColumn("wording", F.array_join(content_words, " "))
    )
    word_sets = (
        comments.filter("wording != ''")
        .groupBy("wording")
        .agg(F.sum("count").alias("count"))
    )
    word_sets = materialize(word_sets.withColumn("words", F.split("wording", " ")))

    clustered = materialize(
        _cluster_comments(word_sets, topics).select(*word_sets.columns, "topic_id")
    )
    # The labels have one row per topic, so they are small enough to broadcast.
    labelled = clustered.select("wording", "topic_id").join(
        F.broadcast(_build_topic_labels(clustered)), "topic_id"
    )
    tags = comments.join(labelled, "wording").select("comment_text", *NO_TOPIC)
    return join_null_safe(commented, tags, ["comment_text"]).fillna(NO_TOPIC)


def _cluster_comments(word_sets: DataFrame, topics: int) -> DataFrame:
    if (num_docs := word_sets.count()) < 2:
        return word_sets.withColumn("topic_id", F.lit(0))
    hashed = HashingTF(
        numFeatures=WORD_BUCKETS, inputCol="words", outputCol="hashed"
    ).transform(word_sets)
    doc_freq = (
        hashed.select(Summarizer.numNonZeros(F.col("hashed"))).first()[0].toArray()
    )
    (nonzero_idx,) = doc_freq.nonzero()

    # Down-weight frequent words, with a smoothing constant so that the rarest are not overweighted.
    # Words shared by all topics would merge them, so the IDF factor down-weights those further.
    weights = Vectors.dense(
        np.log((num_docs + 1) / doc_freq[nonzero_idx])
        / np.sqrt(doc_freq[nonzero_idx] + 0.3 * doc_freq[nonzero_idx].mean())
    )
    stages = [
        VectorSlicer(
            indices=nonzero_idx.tolist(), inputCol="hashed", outputCol="present"
        ),
        ElementwiseProduct(
            scalingVec=weights, inputCol="present", outputCol="weighted"
        ),
        Normalizer(inputCol="weighted", outputCol="unit"),
        PCA(k=min(topics, len(nonzero_idx)), inputCol="unit", outputCol="latent"),
        Normalizer(inputCol="latent", outputCol="features"),
    ]
    points = (
        Pipeline(stages=stages)
        .fit(hashed)
        .transform(hashed)
        .select(*word_sets.columns, "features")
    )
    return with_clusters(materialize(points), topics, "topic_id")


def _build_topic_labels(clustered: DataFrame) -> DataFrame:
    frequency_window = Window.partitionBy("topic_id").orderBy(F.desc("rows"), "word")
    return (
        clustered.select("topic_id", "count", F.explode("words").alias("word"))
        .groupBy("topic_id", "word")
        .agg(F.sum("count").alias("rows"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= _WORDS_PER_LABEL)
        .groupBy("topic_id")
        .agg(
            concat_all(collect_sorted("place", "word")["word"], " ").alias(
                "topic_words"
            )
        )
    )


def comment_topics(
    spark: SparkSession, data_dir: str, topics: int = NUM_TOPICS
) -> DataFrame:
    """Return every clocking row that has a comment, tagged with the comment's topic."""
    return tag_comments(
        Dataset(spark, data_dir).clockings.select(
            "seq", *STAFF_DAY_KEYS, "comment_text"
        ),
        topics,
    )
