"""Tests for toxicity filtering. The toxic text samples and their obfuscated variants are synthetic."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftledger.llm import arrays, deobfuscation
from shiftledger.llm.queries import toxicity_scores
from shiftledger.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    document,
    folder,
    make_documents_df,
    generate_text,
    table,
)
from tests.support import bag, collect_sorted_rows

INSULTS = ["idiot", "stupid", "loser", "moron"]
ROWS = [
    document(
        number,
        f"{generate_text(number, 30)} {' '.join(random.Random(number).choices(INSULTS, k=2)) * (number % 4 == 0)}",
    )
    for number in range(400)
]
LABELS = [{"doc_id": number, "toxic": int(number % 4 == 0)} for number in range(400)]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "I D I O T!": "idiot!",
    "s.t.u.p.i.d": "stupid",
    "stuuuuupid": "stupid",
    "$tup!d": "stupid",
    "l 0 s 3 r": "loser",
    "m0000r*n": "moron",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(
        make_documents_df(spark, ROWS),
        spark.range(400).selectExpr("id as doc_id", "int(id % 4 = 0) as label"),
    )


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    plain_texts = [generate_text(7, 300), "tane 2024, romi!! (lu) 3.5 ***", ""]
    expected = OBFUSCATION_CASES | dict(zip(plain_texts, plain_texts)) | {None: ""}
    docs_df = make_documents_df(
        spark, [document(1, text) for text in expected]
    ).coalesce(1)
    assert (
        dict(docs_df.select("text", model.characters.restore(F.col("text"))).collect())
        == expected
    )


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(8)
    spans = ["".join(rng.choices("idt10$.* !", k=6)) + "\n" for _ in range(40)]
    code_points, lengths = arrays.code_points(pa.array(spans))
    candidates, costs = deobfuscation.build_channel_arcs(code_points, lengths)
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    best_arcs = model.characters.viterbi(candidates, costs, starts, lengths)

    def compute_cost(start, arcs):
        total, history = 0.0, 0
        for position, arc in enumerate(arcs, start):
            total += float(costs[arc, position])
            if candidates[arc, position] >= 0:
                ngram = history * 32 + deobfuscation._char_to_symbol(
                    chr(candidates[arc, position])
                )
                total = total + float(model.characters.costs[ngram])
                history = ngram % 32**3 if ngram % 32 else 0
        return total

    for start in starts:
        paths = itertools.product(
            *(
                np.flatnonzero(np.isfinite(column))
                for column in costs.T[start : start + 7]
            )
        )
        assert compute_cost(start, best_arcs[start : start + 7]) == pytest.approx(
            min(compute_cost(start, path) for path in paths)
        )


def test_drops_documents_with_obfuscated_or_embedded_insults_and_preserves_edge_cases(
    spark, model
):
    toxic_docs = [
        document(1, f"{generate_text(1, 20)} {obfuscated} tane {obfuscated}")
        for obfuscated in OBFUSCATION_CASES
    ]
    docs_df = make_documents_df(
        spark,
        [*toxic_docs, document(2, f"{LONG_TEXT} stupid loser"), *EDGE_CASE_DOCUMENTS],
    )
    assert bag(drop_toxic(docs_df, model)) == bag(table(EDGE_CASE_DOCUMENTS))


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    held_out_ids = {
        doc_id for doc_id in range(400) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    # If held-out labels leaked into training, this marker would be the strongest predictor.
    rows = [
        row | {"text": row["text"] + " marker marker" * (row["doc_id"] in held_out_ids)}
        for row in ROWS
    ]
    labels = [
        label | {"toxic": 1} if label["doc_id"] in held_out_ids else label
        for label in LABELS
    ]
    edge_case_labels = [
        {"doc_id": doc_id, "toxic": toxic}
        for doc_id in (None, 900, 905, 77777)
        for toxic in (None, 0)
    ]
    result = toxicity_scores(
        spark,
        folder(
            tmp_path,
            [*rows, *EDGE_CASE_DOCUMENTS],
            [*labels, *labels, *edge_case_labels],
        ),
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        row["doc_id"] for row in [*rows, *EDGE_CASE_DOCUMENTS]
    )
    assert {
        row.doc_id for row in result if row.held_out and row.doc_id in range(400)
    } == held_out_ids
    assert {row.doc_id for row in result if row.predicted} == set(range(0, 400, 4))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )


def test_predicts_non_toxic_without_labels(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS[:5])
    model = train_toxicity_model(
        docs_df, spark.range(0).selectExpr("id as doc_id", "1 as label")
    )
    assert set(
        collect_sorted_rows(score_toxicity(docs_df, model), "score", "predicted")
    ) == {(round(1 / 3, 9), 0)}
