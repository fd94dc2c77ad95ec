"""From raw documents to a packing of training sequences: filter, deduplicate twice, mix and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and ``labels.parquet``.
All stages except the last preserve their input columns, regardless of name. Every stage processes the full text,
accepts nulls in any column and duplicate rows, and returns no rows for empty input. See the operators for details.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shiftledger.llm.corpus import repartition_if_small
from shiftledger.llm.line_dedup import drop_duplicate_lines
from shiftledger.llm.mixing import mix_sources
from shiftledger.llm.queries import build_packing_manifest, toxicity_model
from shiftledger.llm.simhash import drop_near_duplicates
from shiftledger.llm.toxicity import drop_toxic
from shiftledger.session import build_session, materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a model trained on the ``sf_dir`` labels. Null text counts as empty."""
    return drop_toxic(repartition_if_small(docs), toxicity_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in the document with the lowest id and recompute ``n_chars``. Drops no rows."""
    return drop_duplicate_lines(repartition_if_small(docs))


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. All texts without words form one cluster."""
    return drop_near_duplicates(
        repartition_if_small(docs), shingle_words=3, max_distance=3
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights, preserving ids and dropping empty texts."""
    return mix_sources(repartition_if_small(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row, including duplicates, into sequences of at most 2,048 tokens."""
    return build_packing_manifest(repartition_if_small(docs))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
