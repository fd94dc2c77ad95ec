"""Random allocation of exact quotas to shards, using multivariate hypergeometric sampling in built-in Spark functions.

The distribution is the same as shuffling all blocks and splitting them into equal shards, but only counts are
processed. All randomness comes from hashing a seed, so results are deterministic across reruns and task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.text import let
from shiftledger.session import materialize

# Maximum number of kinds sampled in one row. Urns with more are sampled by group first, then within each group.
KINDS_PER_ROW = 256


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each ``kind``'s ``count`` among shards whose totals differ by at most one. Kinds are numbered from 0.

    Returns ``shard``, ``kind``, a positive ``count``, and ``first``, that kind's total count in all earlier shards.
    Each level of the tree bisects every shard range and samples the counts for its lower half.
    """
    total, num_kinds = (
        value or 0 for value in quotas.agg(F.sum("count"), F.max("kind") + 1).first()
    )

    def shard_offset(shard: Column) -> Column:
        return shard * (total // num_shards) + F.least(shard, F.lit(total % num_shards))

    def make_node(low: Column, high: Column, first: Column, count: Column) -> Column:
        shard_range = F.struct(low.alias("low"), high.alias("high"))
        return F.struct(
            shard_range.alias("urn"), first.alias("first"), count.alias("count")
        )

    zero = F.lit(0).cast("long")
    low = F.col("urn.low")
    high = F.col("urn.high")
    mid = F.shiftright(low + high, 1)
    first = F.col("first")
    count = F.col("count")
    drawn = F.col("drawn")
    root = make_node(zero, zero + num_shards, zero, count)
    nodes = quotas.filter(count > 0).select("kind", F.inline(F.array(root)))
    for _ in range((num_shards - 1).bit_length()):
        sampled = sample_multivariate_hypergeometric(
            nodes.withColumn("draws", shard_offset(mid) - shard_offset(low)),
            num_kinds,
            seed,
        )
        children = F.array(
            make_node(low, mid, first, drawn),
            make_node(mid, high, first + drawn, count - drawn),
        )
        nodes = materialize(
            sampled.select("kind", F.inline(children)).filter(count > 0)
        )
    return nodes.select(low.alias("shard"), "kind", "first", "count")


def sample_multivariate_hypergeometric(
    population: DataFrame, num_kinds: int, seed: int
) -> DataFrame:
    """Sample ``draws`` items without replacement from each ``urn``, which holds ``count`` items of each ``kind``.

    The result replaces ``draws`` with ``drawn``, the number of sampled items of the row's kind.
    """
    entry_struct = F.struct(
        "kind", *(name for name in population.columns if name not in ("kind", "draws"))
    )
    grouped = population.withColumn("group", F.expr(f"kind div {KINDS_PER_ROW}"))
    if num_kinds > KINDS_PER_ROW:
        group_totals = grouped.groupBy(
            "urn", "draws", F.col("group").alias("kind")
        ).agg(F.sum("count").alias("count"))
        group_draws = sample_multivariate_hypergeometric(
            group_totals, math.ceil(num_kinds / KINDS_PER_ROW), seed
        )
        group_draws = group_draws.select(
            "urn", F.col("kind").alias("group"), F.col("drawn").alias("draws")
        )
        grouped = grouped.drop("draws").join(group_draws, ["urn", "group"])

    def make_state(remaining: Column, draws: Column, drawn: Column) -> Column:
        return F.struct(
            remaining.alias("left"), draws.alias("draws"), drawn.alias("drawn")
        )

    def sample_kind(acc: Column, entry: Column) -> Column:
        remaining = acc["left"] - entry["count"]
        stream_seed = F.xxhash64(F.lit(seed), F.lit(num_kinds), "urn", entry["kind"])
        return let(
            sample_hypergeometric(entry["count"], remaining, acc["draws"], stream_seed),
            lambda drawn: make_state(
                remaining, acc["draws"] - drawn, F.array_append(acc["drawn"], drawn)
            ),
        )

    initial_state = make_state(
        F.col("total"), F.col("draws").cast("long"), F.array().cast("array<long>")
    )
    drawn = F.aggregate("entries", initial_state, sample_kind)["drawn"]
    return (
        grouped.groupBy("urn", "group", "draws")
        .agg(
            F.sort_array(F.collect_list(entry_struct)).alias("entries"),
            F.sum("count").alias("total"),
        )
        .select(
            F.inline(
                F.zip_with(
                    "entries",
                    drawn,
                    lambda entry, count: entry.withField("drawn", count),
                )
            )
        )
    )


def sample_hypergeometric(
    successes: Column, failures: Column, draws: Column, stream_seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, deterministically per ``stream_seed``.

    Log weights are accumulated from the probability ratios of consecutive outcomes, and the Gumbel-max trick gives
    an exact sample. Outcomes far from the mean are skipped; by Hoeffding's bound, their combined probability is
    below 10^-21.
    """
    mean = draws.cast("double") * successes / (successes + failures)
    max_deviation = 5 * F.sqrt(F.least(successes, failures, draws))
    lower_bound = F.greatest(F.floor(mean - max_deviation), draws - failures, F.lit(0))
    upper_bound = F.least(F.ceil(mean + max_deviation), draws, successes)

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(stream_seed, outcome), 12) + 0.5
        ) / 2.0**52
        best = F.greatest(
            acc["best"],
            make_candidate(acc["log_weight"] - F.log(-F.log(uniform)), outcome),
        )
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (failures - draws + outcome + 1)
        )
        return make_state(acc["log_weight"] + F.log(ratio), best)

    initial_state = make_state(
        F.lit(0.0), make_candidate(F.lit(-math.inf), lower_bound)
    )
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_state
    )["best"]["outcome"]
