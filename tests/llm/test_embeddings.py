import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shiftledger.llm.binary_codes import (
    Quantizer,
    bucket_keys,
    choose_bands,
    standard_error,
)
from shiftledger.llm.embeddings import SearchConfig, group_embeddings
from shiftledger.llm.linking import assign_cross_clique_tiles
from tests.llm.corpora import find_component_min_ids
from tests.support import bag, get_formatted_plan


def generate_unit_vectors(rng, count, dimension=64):
    vectors = rng.normal(size=(count, dimension))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = generate_unit_vectors(rng, *vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def make_embeddings_df(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    conflicts = dict.fromkeys(
        ["label", "node", "digest", "first", "kept", "n_links"],
        pa.array([1] * len(ids), "int64"),
    )
    return spark.createDataFrame(pa.table(columns | conflicts))


def test_cosine_estimates_are_unbiased_and_match_standard_error():
    rng = np.random.default_rng(1)
    pair = np.vstack(
        [base_vector := np.eye(1, 16), rotate_vectors(rng, base_vector, 0.9)]
    )
    z_scores = []
    for seed in range(500):
        quantizer = Quantizer(seed)
        bits, factors = quantizer.encode(pair)
        estimate = (
            quantizer.decode(bits, factors, 16, 0)[0]
            @ quantizer.decode(bits, factors, 16, 1)[1]
        )
        z_scores.append(
            (estimate - 0.9)
            / standard_error(factors[0, 0], factors[1, 1], 16, 256, 0.9)
        )
    assert np.mean(z_scores) == pytest.approx(0, abs=0.15) and np.std(
        z_scores
    ) == pytest.approx(1, abs=0.1)


@pytest.mark.parametrize("corpus", [10**3, 10**6, 10**9])
def test_lsh_bands_find_pairs_at_threshold_for_any_corpus_size(corpus):
    rng = np.random.default_rng(2)
    bands = choose_bands(corpus, 512, 0.9, 0.001, seed=0)
    vectors = generate_unit_vectors(rng, 2000)
    left, right = (
        bucket_keys(Quantizer(0).encode(side)[0], bands)
        for side in (vectors, rotate_vectors(rng, vectors, 0.9))
    )
    assert (left == right).any(axis=1).mean() >= 0.995
    assert (left[1:] == right[:-1]).mean() <= 2 * 512 / corpus + 1e-4


def test_links_match_brute_force_when_cluster_spans_tiles(spark):
    rng = np.random.default_rng(3)
    background = generate_unit_vectors(rng, 200)
    chain = [generate_unit_vectors(rng, 1)]
    for _ in range(12):
        chain.append(rotate_vectors(rng, chain[-1], 0.93))
    cluster = rotate_vectors(
        rng,
        np.repeat(generate_unit_vectors(rng, 1), 200, axis=0),
        rng.uniform(0.92, 0.999, (200, 1)),
    )
    near_threshold = rotate_vectors(
        rng, background[:80], np.linspace(0.89, 0.91, 80)[:, None]
    )
    vectors = np.vstack(
        [background, near_threshold, *chain, cluster, cluster[:20], background[70:90]]
    )

    ids = rng.permutation(len(vectors)).tolist()
    adjacency = vectors @ vectors.T >= 0.9
    min_ids = find_component_min_ids(ids, np.argwhere(adjacency))
    expected = Counter(
        (vec_id, int(row.sum()) - 1, min_id, vec_id == min_id)
        for vec_id, row, min_id in zip(ids, adjacency, min_ids)
    )
    config = SearchConfig(miss_chance=1e-6, bucket_rows=64, part_rows=80)
    assert (
        bag(group_embeddings(make_embeddings_df(spark, ids, vectors.tolist()), config))
        == expected
    )


def test_counts_dense_cluster_links_without_pairwise_comparison(spark):
    """Pairwise comparison would require 800 million cosine similarities in each of a dozen bands."""
    rng = np.random.default_rng(4)
    vectors = np.vstack(
        [
            rotate_vectors(
                rng, np.repeat(generate_unit_vectors(rng, 1), 40_000, axis=0), 0.99
            ),
            generate_unit_vectors(rng, 300),
        ]
    )
    groups_df = group_embeddings(
        make_embeddings_df(spark, range(len(vectors)), list(vectors))
    )
    counts = bag(groups_df.groupBy("n_links", "kept").count())
    assert counts == {
        (39_999, True, 1): 1,
        (39_999, False, 39_999): 1,
        (0, True, 300): 1,
    }


def test_tiling_avoids_shuffle_and_covers_each_cross_clique_pair_once(spark):
    rows = [
        (node, min(node // 5, 3), node % 3 * (node >= 30)) for node in range(60)
    ] + [(60, 9, 0)]
    tiles_df = assign_cross_clique_tiles(
        spark.createDataFrame(rows, ["node", "bucket", "clique"]), ["bucket"], 8, 2
    )
    assert "hashpartitioning" not in get_formatted_plan(tiles_df)

    pair_counts = Counter(
        (left.node, right.node)
        for left, right in itertools.combinations(
            sorted(tiles_df.collect(), key=lambda row: row.node), 2
        )
        if left.tile == right.tile
        and {left.part, right.part} == {left.tile.low, left.tile.high}
    )
    same_bucket_pairs = (
        (left, right)
        for left, right in itertools.combinations(rows, 2)
        if left[1] == right[1]
    )
    assert pair_counts == {
        (left[0], right[0]): 1
        for left, right in same_bucket_pairs
        if not left[2] == right[2] > 0
    }


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    rows = [
        *enumerate(invalid),
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (None, [6e300, 8e300]),
        (21, [3e-300, 4e-300]),
    ]
    rows += [(22, [3.0, 4.0, 0.0]), (23, [4.0, 3.0]), (None, None)]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23)] + [
        (20, 3, 20, True)
    ] * 2
    expected += [(None, 3, 20, False), (21, 3, 20, False), (None, 0, None, False)]
    assert bag(
        group_embeddings(
            make_embeddings_df(spark, *zip(*rows)), SearchConfig(threshold=0.97)
        )
    ) == Counter(expected)


def test_threshold_is_inclusive_and_empty_input_returns_no_rows(spark):
    at_threshold_df = make_embeddings_df(spark, [1, 2], [[3.0, 4.0], [4.0, 3.0]])
    assert bag(group_embeddings(at_threshold_df, SearchConfig(threshold=0.96))) == {
        (1, 1, 1, True): 1,
        (2, 1, 1, False): 1,
    }
    assert group_embeddings(make_embeddings_df(spark, [], [])).isEmpty()
