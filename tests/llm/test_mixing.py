import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftledger.llm import mixing, splitting_tree
from shiftledger.llm.mixing import (
    MixConfig,
    join_sampled_documents,
    mix_sources,
    plan_mix,
)
from shiftledger.llm.queries import source_mix
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    document,
    folder,
    make_documents_df,
    generate_text,
    table,
)
from tests.support import bag, collect_sorted_rows

SOURCES = ["web"] * 6 + ["Books", "Books", "émail", "news"]
ROWS = [
    document(
        number, generate_text(number, 5 + number % 37), source=SOURCES[number % 10]
    )
    for number in range(600)
]
ROWS += [
    *EDGE_CASE_DOCUMENTS,
    document(700, "one", source="tiny"),
    document(701, "", source="void"),
]


def size(row):
    return len((row["text"] or "").encode().split())


def compute_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    capped_sizes = {}
    while True:
        rate = (sum(sizes.values()) - sum(capped_sizes.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if weight * rate > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_sizes | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_sizes[source] = 3 * sizes[source]
            del weights[source]


def test_sources_meet_target_sizes_regardless_of_partitioning(spark, tmp_path):
    sizes_by_source = defaultdict(list)
    for row in ROWS:
        sizes_by_source[row["source"]].append(size(row))
    targets = compute_target_sizes(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    )

    result = source_mix(spark, folder(tmp_path, ROWS)).collect()
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (row["doc_id"], size(row)) for row in ROWS
    )
    assert all(row.taken == row.copies * row.size and row.copies <= 3 for row in result)
    for source, sizes in sizes_by_source.items():
        source_rows = [row for row in result if row.source_size == sum(sizes)]
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[source]] * len(sizes)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(sizes) / 2
        )

    mixed = bag(mix_sources(make_documents_df(spark, ROWS[::-1]).repartition(3)))
    assert mixed.keys() <= bag(table(ROWS)).keys()
    expected_copies = Counter(row.doc_id for row in result for _ in range(row.copies))
    assert Counter(row[0] for row in mixed.elements()) == expected_copies


def test_explicit_weights_produce_balanced_shuffled_shards(spark):
    config = MixConfig({"web": 1, "news": 1}, budget=0.5, block_docs=1, shard_docs=60)
    mix = plan_mix(make_documents_df(spark, ROWS[:600]), config)
    draws = (
        mix.draws.join(mix.documents, ["key", "repeat"])
        .withColumn("key", F.col("key.doc_id"))
        .toPandas()
    )
    draws = draws.sort_values(["shard", "position"])
    output_rows = (
        mix_sources(make_documents_df(spark, ROWS[:600]), config)
        .select(F.spark_partition_id(), "doc_id")
        .collect()
    )
    assert list(map(tuple, output_rows)) == list(zip(draws.shard, draws.key))
    expected_size = pytest.approx(sum(map(size, ROWS[:600])) / 4, abs=2)
    assert draws.groupby("source")["size"].sum().to_dict() == {
        "web": expected_size,
        "news": expected_size,
    }
    shards = draws.groupby("shard")
    assert len(shards) == math.ceil(len(draws) / 60) and np.ptp(shards.size()) <= 1
    for _, shard in shards:
        assert list(shard.position) == list(range(len(shard)))
        assert (shard.source != shard.source.shift()).sum() > 10


@pytest.fixture
def shuffled_joins(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate joins on large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_document_join_spreads_skewed_key_across_partitions(
    spark, monkeypatch, shuffled_joins
):
    monkeypatch.setattr(mixing, "_REPEATS_PER_ROW", 10)
    rows = [document(1, "the same row")] * 405 + [
        document(2, "another"),
        document(None, "no id"),
    ]
    docs_df = make_documents_df(spark, rows)
    joined_df = join_sampled_documents(
        plan_mix(docs_df, MixConfig(budget=2, min_shards=1)), docs_df
    )
    copies = joined_df.select(
        F.spark_partition_id().alias("task"), "document.*"
    ).toArrow()
    assert bag(copies.drop_columns("task")) == bag(table(rows * 2))
    assert max(Counter(copies["task"].to_pylist()).values()) < len(copies) / 3


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(num_successes, num_failures, sample_size, num_trials):
        params = (
            F.lit(value).cast("long")
            for value in (num_successes, num_failures, sample_size)
        )
        return (
            spark.range(num_trials)
            .select(splitting_tree.sample_hypergeometric(*params, F.col("id")))
            .toArrow()[0]
            .to_numpy()
        )

    expected_pmf = [
        math.comb(6, k) * math.comb(4, 7 - k) / math.comb(10, 7) for k in range(7)
    ]
    assert np.bincount(draw_samples(6, 4, 7, 8000)) / 8000 == pytest.approx(
        expected_pmf, abs=0.02
    )
    samples = draw_samples(30_000, 70_000, 50_000, 300)
    assert samples.mean() == pytest.approx(
        15_000, abs=15
    ) and samples.std() == pytest.approx(72.5, rel=0.15)


def test_split_quotas_assigns_each_block_once_with_many_kinds(spark, monkeypatch):
    monkeypatch.setattr(splitting_tree, "KINDS_PER_ROW", 4)
    quotas_df = spark.range(13).selectExpr("id as kind", "id * id * id as count")
    blocks_by_kind = Counter()
    blocks_by_shard = Counter()
    for shard, kind, offset, count in collect_sorted_rows(
        splitting_tree.split_quotas(quotas_df, 3, seed=1)
    ):
        assert offset == blocks_by_kind[kind] and count > 0
        blocks_by_kind[kind] += count
        blocks_by_shard[shard] += count
    assert blocks_by_kind == {kind: kind**3 for kind in range(1, 13)}
    assert blocks_by_shard == dict.fromkeys(range(3), 2028)
