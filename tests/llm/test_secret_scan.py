"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shiftledger.llm.queries import secret_findings
from shiftledger.llm.secret_scan import scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    document,
    folder,
    make_documents_df,
    read_table_rows,
)
from tests.support import bag, collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def base_findings(row):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, row["text"] or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        row["doc_id"],
        *(serialized.count(kind) for kind in RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_base_spans_match_reference_regex_search(spark, small_tables, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🦊",
        "AKIA",
        "Q7W8E9",
        "0123abcd" * 2,
        "short",
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(150)]
    texts += ["token: secret = abcdefgh", "é password=made.up.1 " * 5000]
    rows = [
        *read_table_rows(small_tables),
        *EDGE_CASE_DOCUMENTS,
        *(document(2000 + i % 140, text) for i, text in enumerate(texts)),
    ]
    rows += [rows[-1], document(None, texts[0], source=None)]
    findings = secret_findings(spark, folder(tmp_path, rows)).toArrow()
    assert all(sum(findings[f"n_{kind}"].to_pylist()) for kind in RULES)
    assert bag(findings.select(range(5))) == Counter(map(base_findings, rows))
    assert all(
        row["spans"].count("assign") == row["n_assign"] for row in findings.to_pylist()
    )


def test_owner_counts_distinguish_examples_from_live_credentials(spark):
    example_token, single_owner_token, shared_token = (
        f"Bearer {letter}madeUp7Qx91LmZp04KdRt" for letter in "abc"
    )
    text_owner_pairs = [
        *((f"{example_token} token=Zq81mmadeup", owner) for owner in "aabcde"),
        *((single_owner_token, owner) for owner in "aaaaaa"),
        *((shared_token, owner) for owner in ("a", None)),
        ("password=changeme123", "a"),
    ]
    rows = [
        document(doc_id, text, source=owner)
        for doc_id, (text, owner) in enumerate(text_owner_pairs)
    ]
    findings_df = scan_secrets(make_documents_df(spark, rows + rows[:7])).select(
        F.inline("findings")
    )
    assert collect_sorted_rows(
        findings_df.groupBy("kind", "verdict", "repositories", "owners").count()
    ) == [
        ("assign", "example", 6, 5, 12),
        ("assign", "placeholder", 1, 1, 1),
        ("bearer", "owner_specific", 6, 1, 7),
        ("bearer", "shared", 2, 2, 2),
    ]
