"""Tests for quality scoring. The low-quality text samples are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shiftledger.llm.passages import NUM_FEATURES, extract_passage_features
from shiftledger.llm.quality import (
    AttentionForwardPass,
    init_weights,
    score_quality,
    train_quality_model,
)
from shiftledger.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    document,
    folder,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: 4 * value.astype(float) for name, value in init_weights(rng).items()
    }
    features = rng.normal(size=(9, NUM_FEATURES)) / 2
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(name, delta):
        scores = AttentionForwardPass(
            weights | {name: weights[name] + delta}, features, bag_sizes
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        AttentionForwardPass(weights, features, bag_sizes).gradients(labels).items()
    ):
        step = rng.normal(size=gradient.shape) * 1e-6
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_passage_features_are_independent_of_batching():
    texts = [row["text"] or "" for row in EDGE_CASE_DOCUMENTS] + ["a a a", "a a a"]
    batch_features, bag_sizes = extract_passage_features(pa.array(texts), 64)
    assert list(bag_sizes) == [
        max(-(-len(text.encode().split()) // 64), 1) for text in texts
    ]
    assert np.array_equal(
        batch_features,
        np.vstack(
            [extract_passage_features(pa.array([text]), 64)[0] for text in texts]
        ),
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_tables, tmp_path):
    true_labels = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(medium_tables, "labels")
        if label["doc_id"] < 900
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    labels = [
        {"doc_id": doc_id, "quality": quality ^ (doc_id in held_out_ids)}
        for doc_id, quality in true_labels.items()
    ]
    labels += [
        {"doc_id": doc_id, "quality": quality}
        for doc_id in (None, 900, 905)
        for quality in (None, 1)
    ]
    rows = [*read_table_rows(medium_tables)[:900], *EDGE_CASE_DOCUMENTS]
    result = quality_scores(spark, folder(tmp_path, rows, labels)).collect()

    assert Counter(row.doc_id for row in result) == Counter(
        row["doc_id"] for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    held_out_rows = [
        row for row in result if row.held_out and row.doc_id in true_labels
    ]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.97
    )


def test_attention_identifies_low_quality_passage_in_long_document(spark):
    def make_text(seed, num_passages, corrupt_index):
        passages = (generate_text(seed * 1000 + i, 16) for i in range(num_passages))
        return " ".join(
            passage.replace(" ", "$$ ") if i == corrupt_index else passage
            for i, passage in enumerate(passages)
        )

    train_df = make_documents_df(
        spark,
        [document(doc_id, make_text(doc_id, 8, doc_id % 16)) for doc_id in range(240)],
    )
    model = train_quality_model(
        train_df,
        train_df.selectExpr("doc_id", "int(doc_id % 16 >= 8) as label"),
        passage_words=16,
    )
    test_df = make_documents_df(
        spark,
        [document(1, make_text(500, 40, 37)), document(2, make_text(501, 40, None))],
    )
    corrupt_row, clean_row = collect_sorted_rows(
        score_quality(test_df, model),
        "doc_id",
        "predicted",
        "n_passages",
        "top_passage",
    )
    assert corrupt_row == (1, 0, 40, 37) and clean_row[:3] == (2, 1, 40)


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS[:5])
    model = train_quality_model(
        docs_df, spark.range(0).selectExpr("id as doc_id", "1 as label")
    )
    assert set(
        collect_sorted_rows(score_quality(docs_df, model), "score", "predicted")
    ) == {(0.5, 1)}
