"""Queries that run each operator on the full tables in a data directory, as functions of ``(spark, data_dir)``.

They return digests instead of text, which is enough to audit a corpus or compare two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.corpus import in_fold, read_table
from shiftledger.llm.embeddings import group_embeddings
from shiftledger.llm.language import identify_languages, train_language_model
from shiftledger.llm.line_dedup import dedup_lines
from shiftledger.llm.mixing import plan_mix
from shiftledger.llm.packing import pack_pieces
from shiftledger.llm.quality import score_quality, train_quality_model
from shiftledger.llm.secret_scan import scan_secrets
from shiftledger.llm.simhash import group_near_duplicates
from shiftledger.llm.tokens import tokenize_pieces
from shiftledger.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and labels in ``data_dir``, holding out a fifth of the labels."""
    return train_toxicity_model(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic", in_fold(5, 0)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document's restored text is toxic, and whether its label was held out."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return _with_held_out(scored, in_fold(5, 0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and highest-attention passage, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = train_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _with_held_out(score_quality(docs, model), held_out)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    return _with_held_out(
        identify_languages(docs, train_language_model(docs.filter(~held_out))), held_out
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of the secrets in each document, with counts by base kind and by ownership verdict."""

    def filter_findings(field: str, value: str | bool) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding["kind"], finding["start"], finding["end"]
                ),
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in ("assign", "access", "hex")),
        F.sha2(format_spans(filter_findings("base", True)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("owner_specific", "shared", "example", "placeholder")
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and its sampled words, copies and shards."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    doc_shards = plan.draws.groupBy("key", "repeat").agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    num_copies = F.coalesce(F.array_size("shards"), F.lit(0))
    return plan.documents.join(doc_shards, ["key", "repeat"], "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * num_copies).alias("taken"),
        num_copies.alias("copies"),
        F.concat_ws(",", F.col("shards").cast("array<string>")).alias("shards"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, the number already seen in earlier documents, and a digest of the rest."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.9), its group, and whether it is the group representative."""
    return group_embeddings(read_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in sequences of at most 2,048 tokens, and a checksum of its token ids."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with their CRC-32."""
    pieces = tokenize_pieces(docs)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _with_held_out(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
