import duckdb

from shiftledger.llm.line_dedup import dedup_lines, drop_duplicate_lines
from shiftledger.llm.queries import deduplicated_lines
from shiftledger.llm.sql import DEDUPLICATED_LINES
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    document,
    folder,
    make_documents_df,
    read_table_rows,
    table,
)
from tests.support import bag, collect_sorted_rows


def test_matches_sql_on_regular_and_edge_case_documents(spark, small_tables, tmp_path):
    rows = [
        *read_table_rows(small_tables),
        *EDGE_CASE_DOCUMENTS,
        document(950, f"{LONG_TEXT[:99_000]}\nown line\n"),
        document(None, LONG_TEXT),
    ]
    expected = (
        duckdb.connect()
        .register("documents", table(rows))
        .sql(DEDUPLICATED_LINES)
        .to_arrow_table()
    )
    assert max(expected["n_dropped"].to_pylist()) == 2500
    assert bag(deduplicated_lines(spark, folder(tmp_path, rows))) == bag(expected)


def test_keeps_duplicate_line_only_in_first_document(spark):
    texts = {
        1: "All rights reserved\nall rights reserved\nnine char\nÉcole normale",
        2: "\t ALL RIGHTS RESERVED\r\nnine char\n\nécole normale\nall rights reserved",
        3: None,
        None: "all rights reserved",
    }
    docs_df = make_documents_df(spark, [document(*item) for item in texts.items()] * 2)
    deduped_df = drop_duplicate_lines(docs_df)
    deduped_text = "nine char\n\nécole normale"
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (None, "", 0),
        (1, texts[1], len(texts[1])),
        (2, deduped_text, len(deduped_text)),
        (3, None, 0),
    ]
    assert bag(deduped_df) == {
        (doc_id, text, "en", "web", n_chars, *CONFLICTING_COLUMNS): 2
        for doc_id, text, n_chars in expected
    }
    assert (
        collect_sorted_rows(
            dedup_lines(docs_df, min_documents=4).filter("n_dropped > 0"), "doc_id"
        )
        == []
    )
