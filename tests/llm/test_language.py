import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shiftledger.llm.language import identify_languages, train_language_model
from shiftledger.llm.queries import language_predictions
from shiftledger.llm.segmentations import Lattice, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    document,
    folder,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support import bag, collect_sorted_rows

VOCABULARY = Vocabulary([b"ab", b"ba", b"aba", b"abab", b"bb", "é".encode(), b"bbbbbb"])


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_lattice_marginalizes_over_all_segmentations():
    piece_probs = (
        np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T
    )
    words = ["ababab", "a", "béabb", "bbbbbbbb", "🦊ba"]
    counts = np.array([3, 1, 2, 1, 5])
    likelihoods = []
    expected_counts = np.zeros(len(piece_probs))
    for word, count in zip(words, counts):
        paths = [
            (piece_ids, piece_probs[piece_ids].prod(axis=0))
            for piece_ids in enumerate_segmentations(word.encode())
        ]
        likelihoods.append(sum(path_prob for _, path_prob in paths))
        for piece_ids, path_prob in paths:
            np.add.at(
                expected_counts, piece_ids, count * path_prob[0] / likelihoods[-1][0]
            )
    lattice = Lattice(VOCABULARY, pa.array(words))
    assert lattice.log_likelihoods(piece_probs) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_uses(piece_probs[:, 0], counts) == pytest.approx(
        expected_counts
    )


def test_long_word_does_not_underflow():
    piece_probs = np.full((len(VOCABULARY.pieces), 1), 2e-7)
    assert Lattice(VOCABULARY, pa.array(["z" * 5000])).log_likelihoods(
        piece_probs
    ) == pytest.approx(5000 * math.log(2e-7))


def test_predicts_held_out_documents_without_label_leakage(
    spark, small_tables, tmp_path
):
    true_labels = {row["doc_id"]: row["lang"] for row in read_table_rows(small_tables)}
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    rows = [
        row | {"lang": "hidden"} if row["doc_id"] in held_out_ids else row
        for row in read_table_rows(small_tables)
    ]
    predictions = language_predictions(
        spark, folder(tmp_path, [*rows, *EDGE_CASE_DOCUMENTS])
    ).collect()

    assert Counter(row.doc_id for row in predictions) == Counter(
        row["doc_id"] for row in [*rows, *EDGE_CASE_DOCUMENTS]
    )
    held_out_predictions = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    assert {row.doc_id for row in held_out_predictions} == held_out_ids
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in held_out_predictions]
        )
        >= 0.95
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "hidden" for row in predictions)
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        None,
        900,
        901,
        902,
        908,
    }


def test_scores_full_text_and_breaks_ties_alphabetically(spark):
    greek, latin = (generate_text(1, 200, letters) for letters in ("αβγδ", "abcd"))
    training_rows = [
        document(1, greek, lang="el"),
        document(2, latin, lang="la"),
        document(3, latin, lang="it"),
    ]
    model = train_language_model(
        make_documents_df(spark, training_rows), VOCABULARY, passes=1
    )
    test_df = make_documents_df(
        spark, [document(1, f"{latin} " * 50 + f"{greek} " * 200), document(2, latin)]
    )
    assert collect_sorted_rows(identify_languages(test_df, model)) == [
        (1, "el", 1.0),
        (2, "it", 0.5),
    ]


def test_predicts_undetermined_without_labelled_text(spark):
    docs_df = make_documents_df(
        spark, [document(1, "some words", lang=None), document(1, None)]
    )
    assert bag(
        identify_languages(docs_df, train_language_model(docs_df, VOCABULARY))
    ) == {(1, "und", 0.0): 2}
