"""Helpers for reading a corpus, building row keys and sampling labelled training data for a classifier."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.columns import quoted, row_fingerprint
from shiftledger.llm.text import shingle_hashes, text_or_empty

# Below this many bytes per core, repartitioning a table costs less than leaving cores idle.
_SMALL_BYTES_PER_CORE = 8 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from ``data_dir``."""
    return repartition_if_small(
        spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame with few input files across all cores. Otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    is_small = (
        size_bytes < num_cores * _SMALL_BYTES_PER_CORE
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if is_small else df


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a struct named ``document`` to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted, docs.columns)).alias("document")


def row_key(docs: DataFrame) -> Column:
    """Build a compact, non-null surrogate key named ``key``. Only rows equal in every column share it."""
    metadata_fingerprint = row_fingerprint(
        name for name in docs.columns if name != "text"
    )
    return F.struct(
        "doc_id",
        F.xxhash64("text", F.isnull("text"), metadata_fingerprint).alias("digest"),
    ).alias("key")


def join_documents(selected_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each selected row to its deduplicated ``document`` on ``key``. The texts are shuffled once."""
    return (
        docs.select(row_key(docs), row_struct(docs))
        .dropDuplicates(["key"])
        .join(selected_df, "key")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents, returning their full ``text``, ``label`` and a ``draw`` sort key.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, ids with conflicting labels, and null
    ids are ignored. Sampling uses a hash of the id, so it is deterministic, and an id with several texts uses the
    one that sorts first. Within each label, texts are deduplicated by minimum shingle hash, so that a large cluster
    of near-duplicates cannot dominate the sample.
    """
    valid_labels_df = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Prefilter by hash so that only slightly more than max_examples rows are sorted, regardless of the label count.
    fraction = (1.1 * max_examples + 100) / max(valid_labels_df.count(), 1)
    id_hash = F.xxhash64("doc_id")
    candidates_df = valid_labels_df.filter(
        id_hash / 2.0**64 + 0.5 <= fraction
    ).select("doc_id", "label", id_hash.alias("draw"))
    sampled_df = candidates_df.orderBy("draw").limit(max_examples)
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    examples_df = texts_df.groupBy("draw", "label").agg(F.min("text").alias("text"))
    min_hash = F.array_min(shingle_hashes(F.col("text"), 3)).alias("likeness")
    deduped_df = examples_df.groupBy("label", min_hash).agg(
        F.min(F.struct("draw", "text")).alias("first")
    )
    return deduped_df.select("first.draw", "first.text", "label")
