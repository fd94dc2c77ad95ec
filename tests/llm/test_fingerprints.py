import random
from collections import Counter
from os.path import commonprefix

from pyspark.sql import functions as F

from shiftledger.llm.fingerprints import (
    BASES,
    MODULI,
    common_extension,
    fingerprint_documents,
    spans_equal,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support import bag


def fingerprint(text):
    hashes = [0] * len(MODULI)
    for character in reversed(text):
        hashes = [
            (value * base + ord(character) + 1) % prime
            for value, base, prime in zip(hashes, BASES, MODULI)
        ]
    return "".join(f"{number:08x}" for number in (len(text), *hashes))


def compared(row):
    text = row["text"] or ""
    edited = (
        text[:4500].replace("ta ne", "?") + text[4500:]
        if row["source"]
        else text.replace("ta ta ta", "")
    )
    prefix_len = len(commonprefix([text, edited]))
    suffix_len = len(commonprefix([text[prefix_len:][::-1], edited[prefix_len:][::-1]]))
    similarity = (prefix_len + suffix_len) / len(text) if text else 1.0
    return (
        row["doc_id"],
        len(text),
        fingerprint(text),
        fingerprint(edited),
        prefix_len,
        suffix_len,
        round(similarity, 9),
    )


def test_fingerprints_and_similarity_match_reference_implementation(spark):
    edited_text = F.expr(
        "if(source is null, replace(text, 'ta ta ta'), replace(left(text, 4500), 'ta ne', '?') || substr(text, 4501))"
    )
    result_df = fingerprint_documents(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS)
        .coalesce(1)
        .withColumn("new.text", edited_text),
        ["new.text"],
    )
    expected = Counter(map(compared, EDGE_CASE_DOCUMENTS))
    assert any(0 < row[-1] < 1 for row in expected)
    assert (
        bag(
            result_df.select(
                "doc_id",
                "n_chars",
                F.col("fingerprint").alias("own"),
                F.inline("versions"),
            )
        )
        == expected
    )


def test_fingerprinting_handles_no_version_columns_and_empty_input(spark):
    result_df = fingerprint_documents(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS[:3])
    ).select("fingerprint", F.size("versions"))
    assert bag(result_df) == {
        ("0" * 32, 0): 2,
        (fingerprint(EDGE_CASE_DOCUMENTS[1]["text"]), 0): 1,
    }
    assert fingerprint_documents(make_documents_df(spark, []), ["lang"]).isEmpty()


def test_span_comparison_matches_direct_string_comparison(spark):
    rng = random.Random(5)
    texts = [
        None,
        "",
        "a" * 9000,
        "a" * 8200 + "🦊" * 99,
        *("".join(rng.choices("aa🦊", k=30)) for _ in range(9)),
    ]
    offsets = [None, -1, 0, 0, 1, 2, 7, 28, 30, 31, 4095, 4096]
    cases = [
        tuple(map(rng.choice, (texts, offsets, texts, offsets, offsets)))
        for _ in range(900)
    ]

    def compute_expected(left, left_start, right, right_start, length):
        operands = (left or "", left_start), (right or "", right_start)
        if any(
            offset is None or not 0 <= offset <= len(text) for text, offset in operands
        ):
            return None, None
        suffixes = [text[offset:] for text, offset in operands]
        in_bounds = length is not None and 0 <= length <= min(map(len, suffixes))
        return len(commonprefix(suffixes)), (
            suffixes[0][:length] == suffixes[1][:length] if in_bounds else None
        )

    cases_df = spark.createDataFrame(
        cases, "a string, i int, b string, j int, n int"
    ).coalesce(2)
    columns = list(map(F.col, cases_df.columns))
    actual = cases_df.select(
        common_extension(*columns[:4]), spans_equal(*columns)
    ).collect()
    assert list(map(tuple, actual)) == [compute_expected(*case) for case in cases]
