"""Integration tests for the corpus pipeline. The toxic text samples are synthetic."""

import pickle
import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from shiftledger.llm import queries
from shiftledger.llm.fingerprints import PrefixHashes
from shiftledger.session import materialize
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, document, folder, generate_text
from tests.llm.test_toxicity import LABELS, ROWS
from tests.support import get_formatted_plan, collect_sorted_rows

NOTICE = "All rights reserved by nobody"


@pytest.fixture
def plans(monkeypatch):
    """Capture the query plan of every subsequent Parquet write."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        captured_plans.append(get_formatted_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return captured_plans


def test_each_stage_processes_previous_stage_output(spark, tmp_path, plans):
    article = generate_text(77, 3000)
    overlapping_docs = [
        document(500, f"{generate_text(500, 40)}\n{NOTICE}", source="news"),
        document(501, f"{NOTICE}\n{generate_text(501, 40)}", source="news"),
        document(502, article),
        document(503, f"{article} reposted"),
    ]
    rows = [*ROWS, *overlapping_docs, *EDGE_CASE_DOCUMENTS]
    input_dir = folder(tmp_path, rows, LABELS)
    docs_df = input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    ids, results = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = results[name] = materialize(stage(spark, docs_df, input_dir))
        ids[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        )

    assert Counter(row["doc_id"] for row in rows) - ids["toxicity"] == Counter(
        range(0, 400, 4)
    )
    assert ids["line_dedup"] == ids["toxicity"]
    assert collect_sorted_rows(
        results["line_dedup"].where(f"contains(text, '{NOTICE}')"), "doc_id"
    ) == [(500,)]
    assert ids["line_dedup"] - ids["simhash_dedup"] == Counter(
        [503, None, 901, 902, 905]
    )
    assert (
        ids["mixing"].keys() <= ids["simhash_dedup"].keys() - {900}
        and ids["mixing"][501] == 3
    )
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted_rows(docs_df.where("piece = 0"), "doc_id")
        )
        == ids["mixing"]
    )
    for operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "SinglePartition",
    ):
        assert not any(operator in plan for plan in plans)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.secret_findings,
        queries.quality_scores,
        queries.language_predictions,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, folder(tmp_path, [])).collect() == []


@pytest.mark.parametrize("query", [queries.secret_findings, queries.source_mix])
def test_secret_scan_and_mixing_run_no_python_on_executors(
    spark, small_tables, plans, query
):
    plans.append(get_formatted_plan(query(spark, small_tables)))
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    payload = cloudpickle.dumps((PrefixHashes, pa.array(["text"])))
    script = "import pickle, sys; kind, texts = pickle.load(sys.stdin.buffer); "
    script += "pickle.dump(kind(texts).fingerprints(), sys.stdout.buffer); assert 'shiftledger' not in sys.modules"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=payload,
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert (
        pickle.loads(result.stdout) == PrefixHashes(pa.array(["text"])).fingerprints()
    )
