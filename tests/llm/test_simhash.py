import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from shiftledger.llm.queries import simhash_groups
from shiftledger.llm.simhash import build_covering_masks, drop_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    document,
    folder,
    make_documents_df,
    find_component_min_ids,
    generate_text,
    read_table_rows,
    table,
)
from tests.support import bag


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_expected_clusters(rows):
    fingerprints = [fingerprint(row["text"]) for row in rows]
    ids = [row["doc_id"] for row in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = [
        (i, j) for i, j in pairs if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    ]
    return list(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            find_component_min_ids(ids, edges),
        )
    )


def generate_near_duplicate_chain(count):
    """Yield documents that each differ from the previous one by a word, so clusters are connected transitively."""
    words = generate_text(9, 600).split()
    rng = random.Random(9)
    for i in range(count):
        words[rng.randrange(len(words))] = f"Edit{i}"
        yield document(5000 - i, " ".join(words))


def test_clusters_match_brute_force_pairwise_comparison(spark, small_tables, tmp_path):
    rows = [
        *read_table_rows(small_tables),
        *EDGE_CASE_DOCUMENTS,
        *generate_near_duplicate_chain(120),
        document(1, "ONE  two"),
        document(0, "one\ttwo"),
    ]
    expected = compute_expected_clusters(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 30
    assert bag(simhash_groups(spark, folder(tmp_path, rows))) == Counter(expected)


def test_deduplication_keeps_one_row_per_cluster_when_buckets_are_split(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *generate_near_duplicate_chain(40)]
    deduplicated = bag(
        drop_near_duplicates(make_documents_df(spark, rows), part_rows=2)
    )
    assert deduplicated.keys() <= bag(table(rows)).keys() and set(
        deduplicated.values()
    ) == {1}
    # Two unrelated documents share doc_id 906, so it appears twice.
    assert Counter(row[0] for row in deduplicated) == Counter(
        [*{row[2] for row in compute_expected_clusters(rows)}, 906]
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_hamming_radius(radius):
    masks = build_covering_masks(radius)
    assert min((mask % 2**64).bit_count() for mask in masks) >= 32
    for bits in itertools.combinations(
        [1 << position for position in range(64)], radius
    ):
        assert any(not mask & sum(bits) for mask in masks)
