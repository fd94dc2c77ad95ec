import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from shiftledger.llm.corpus import tokenizer_file
from shiftledger.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    reduce_by_dominance,
)
from shiftledger.llm.queries import packed_sequences
from shiftledger.llm.tokens import tokenize_pieces
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    document,
    folder,
    make_documents_df,
    read_table_rows,
)
from tests.support import bag, collect_sorted_rows


def pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for row in rows:
        token_ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield row["doc_id"], piece_index, start, len(chunk), chunk.tobytes()


def generate_random_documents(count):
    fragments = [
        *"aZÉßÿΣİ'.,!<|>1 \n\t ́̌\x1c字",
        "'S",
        "'re",
        "J",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = random.Random(2)
    return [
        document(3000 + i, "".join(rng.choices(fragments, k=40))) for i in range(count)
    ]


def test_packed_pieces_match_tokenizer_and_do_not_overlap(
    spark, small_tables, tmp_path
):
    boundary_docs = [
        document(4000 + num_words, "cat " * num_words)
        for num_words in (2046, 2047, 2048)
    ]
    rows = [
        *read_table_rows(small_tables),
        *EDGE_CASE_DOCUMENTS,
        *generate_random_documents(300),
        *boundary_docs,
    ]
    packed = packed_sequences(spark, folder(tmp_path, rows)).toArrow()
    expected = Counter(
        (*piece, zlib.crc32(ids))
        for *piece, ids in pieces(rows, "word_bpe_49k.json", 2048)
    )
    assert (
        bag(packed.select(["doc_id", "piece", "start", "length", "ids_crc32"]))
        == expected
    )

    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed.select(["sequence_id", "offset", "length"])
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 2048) + 1


def test_byte_bpe_sequences_contain_each_piece_once(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS[:5],
        *EDGE_CASE_DOCUMENTS[7:],
        *generate_random_documents(20),
    ]
    tokenizer_name = "byte_bpe_50k.json"
    packed_df = pack_pieces(
        tokenize_pieces(
            make_documents_df(spark, rows), tokenizer_file(tokenizer_name), capacity=50
        ),
        capacity=50,
    )
    actual = Counter(
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 50])
    )
    assert actual == Counter(
        (piece[0], piece[-1]) for piece in pieces(rows, tokenizer_name, 50)
    )


def test_packs_duplicates_with_conflicting_column_names_and_rejects_invalid_lengths(
    spark,
):
    duplicates_df = spark.range(900).selectExpr(
        "3 as length", "'r' as rank", "'t' as times", "'o' as offset"
    )
    actual = collect_sorted_rows(
        pack_pieces(duplicates_df, capacity=10),
        "sequence_id",
        "offset",
        "rank",
        "times",
    )
    assert actual == [
        (sequence_id, offset, "r", "t")
        for sequence_id in range(300)
        for offset in (0, 3, 6)
    ]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.sql("select explode(array(0, 5, 11, null)) as length"), capacity=10
        )


@cache
def fewest_bins(lengths, rooms=(), capacity=30):
    if not lengths:
        return len(rooms)
    candidates = (
        (*rooms[:i], free_space - lengths[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, capacity))
        if free_space >= lengths[0]
    )
    return min(
        fewest_bins(lengths[1:], tuple(sorted(candidate))) for candidate in candidates
    )


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, seen_piece_counts = random.Random(4), set()
    for _ in range(400):
        lengths = sorted(
            rng.choices(range(rng.choice([2, 7]), rng.choice([16, 31])), k=9),
            reverse=True,
        )
        fixed_patterns, remaining_counts = reduce_by_dominance(Counter(lengths), 30)
        bins = [
            list(Counter(contents).elements())
            for count, contents in fixed_patterns
            for _ in range(count)
        ]
        remaining = sorted(Counter(remaining_counts).elements(), reverse=True)
        assert sorted(sum(bins, remaining), reverse=True) == lengths and all(
            sum(items) <= 30 for items in bins
        )
        assert len(bins) + fewest_bins(tuple(remaining)) == fewest_bins(tuple(lengths))
        seen_piece_counts |= set(map(len, bins))
    assert seen_piece_counts == {1, 2, 3}


def test_histogram_best_fit_matches_per_piece_best_fit():
    rng = random.Random(6)
    for _ in range(60):
        lengths, expected_loads = rng.choices(rng.sample(range(1, 41), 7), k=80), []
        for length in sorted(lengths, reverse=True):
            best_load = max(
                (load for load in expected_loads if load + length <= 40), default=0
            )
            if best_load:
                expected_loads.remove(best_load)
            expected_loads.append(best_load + length)
        patterns = best_fit_decreasing(Counter(lengths), 40)
        actual_loads = [
            sum(Counter(contents).elements())
            for count, contents in patterns
            for _ in range(count)
        ]
        assert sorted(actual_loads) == sorted(expected_loads)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    fixed_patterns, remaining_counts = reduce_by_dominance(
        {length: 10**11 // length for length in range(1, 2049)}, 2048
    )
    assert len(fixed_patterns + best_fit_decreasing(remaining_counts, 2048)) <= 3 * 2048
