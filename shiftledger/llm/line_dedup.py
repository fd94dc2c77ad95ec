"""Deduplicate lines across documents to remove boilerplate such as menus, notices and quoted passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import prevent_inlining
from shiftledger.llm.corpus import row_struct
from shiftledger.llm.text import WHITE_SPACE, let, lower_ascii, text_or_empty
from shiftledger.operators.joins import join_null_safe
from shiftledger.session import materialize


def dedup_lines(
    docs: DataFrame, *, min_chars: int = 10, min_documents: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped``, ``kept_text`` and the input row as ``document`` for each row.

    The deduplication key is the line with whitespace trimmed and ASCII letters lowercased. If a key has at least
    ``min_chars`` code points and appears in at least ``min_documents`` documents, it is removed from all but the one
    with the smallest id, which keeps every occurrence. Only 128-bit key hashes are aggregated; the texts are shuffled
    once.

    A null or empty text counts as one empty line, and texts are never truncated. Rows with the same id count as one
    document, so duplicate rows do not remove each other's lines. Rows with a null id count as one document that sorts
    last. Other columns are ignored regardless of their names, and empty input gives empty output.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    # The distinct count aggregates by line and document first, which avoids skew from very common lines.
    duplicate_lines = (
        lines.groupBy("line")
        .agg(
            F.count_distinct(F.struct("key.doc_id")).alias("documents"),
            F.min("key.doc_id").alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    positions_to_drop = (
        join_null_safe(lines, duplicate_lines, ["line"], "inner")
        .filter(~F.col("key.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("key")
        .agg(F.collect_set("position").alias("dropped"))
    )
    text = text_or_empty("document.text")
    dropped = F.col("dropped")
    return join_null_safe(
        docs.select(_text_key(), row_struct(docs)), positions_to_drop, ["key"]
    ).select(
        "key.doc_id",
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(dropped.isNull(), text)
        .otherwise(_remove_lines_at(text, dropped))
        .alias("kept_text"),
        "document",
    )


def drop_duplicate_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated by ``dedup_lines`` and ``n_chars`` recomputed if present.

    Rows are never dropped, even if all their lines are. Rows with no removed lines are unchanged, including null text.
    """
    is_changed = F.col("n_dropped") > 0
    kept_text = F.col("kept_text")
    columns = {name: F.col("document")[name] for name in docs.columns}
    for name, value in (("text", kept_text), ("n_chars", F.length(kept_text))):
        if name in columns:
            columns[name] = F.when(is_changed, value).otherwise(columns[name])
    return dedup_lines(docs, **options).select(
        *(value.alias(name) for name, value in columns.items())
    )


def _text_key() -> Column:
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("digest")).alias("key")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    normalised = F.col("normal")
    line_hash = F.struct(
        F.xxhash64(normalised).alias("high"),
        F.xxhash64(F.lit(1), normalised).alias("low"),
    )
    return (
        docs.select(_text_key(), text_or_empty().alias("text"))
        .select("key", F.posexplode(F.split("text", "\n")).alias("position", "raw"))
        .withColumn(
            "normal", prevent_inlining(lower_ascii(F.btrim("raw", F.lit(WHITE_SPACE))))
        )
        .filter(F.length(normalised) >= min_chars)
        .select("key", "position", line_hash.alias("line"))
    )


def _remove_lines_at(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
