"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key document row node count size score predicted position shard kind first piece length label hashes fingerprint "
    "n_lines n_dropped kept_text dropped findings repeat component_id sequence_id offset a.b`c"
).split()


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ta", "ne", "ro", "mi", "lu", "sé", "an", "th"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def document(doc_id: int | None, text: str | None, **overrides) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": "web",
        "n_chars": len(text or ""),
    } | overrides


LONG_TEXT = "\n".join(generate_text(1000 + line, 20) for line in range(2500))

# Covers nulls in every column, empty, blank and very long texts, a duplicate row, and two texts with the same ID.
EDGE_CASE_DOCUMENTS = [
    dict.fromkeys(DOCUMENT_SCHEMA.names),
    document(None, generate_text(601, 40)),
    document(900, None),
    document(901, ""),
    document(902, " \t\n\x0b\x0c\r "),
    document(903, LONG_TEXT, source=None, lang=None, n_chars=None),
    document(904, "x" * 30_000),
    document(905, generate_text(602, 30)),
    document(905, generate_text(602, 30)),
    document(906, generate_text(603, 30)),
    document(906, generate_text(604, 30)),
    document(-7, "ÀB Ωİ 🦊́ \0 J̌ ǅ end\x1f 12"),
    document(908, "404 -- !!"),
]


def table(rows: Iterable[dict], add_conflicting_columns: bool = True) -> pa.Table:
    documents = pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMNS if add_conflicting_columns else ():
        documents = documents.append_column(
            name, pa.array([name] * len(documents), pa.string())
        )
    return documents


def make_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a documents DataFrame that includes all ``CONFLICTING_COLUMNS``."""
    return spark.createDataFrame(table(rows))


def folder(path: Path, rows: Iterable[dict], labels: Iterable[dict] = ()) -> str:
    """Write the documents (including ``CONFLICTING_COLUMNS``) and labels as Parquet, and return the directory."""
    pq.write_table(table(rows), path / "documents.parquet")
    label_schema = pa.schema(
        {"doc_id": "int64", "quality": "int32", "toxic": "int32", "label": "string"}
    )
    pq.write_table(
        pa.Table.from_pylist(list(labels), label_schema), path / "labels.parquet"
    )
    return str(path)


def read_table_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def find_component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each node's connected component. ``edges`` are index pairs into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
