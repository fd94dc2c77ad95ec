"""Mix sources according to target weights, producing shards that are each a random sample of the full mix.

1. Compute a target word count for each source.
2. Shuffle each source's documents and cycle through them to get as close to the target as possible. Split the
   resulting stream into blocks; the block count is the source's exact quota.
3. Distribute the quotas across shards with a splitting tree.
4. Assign each shard a disjoint range of each source's permuted blocks, then shuffle the documents within the shard.

Uses only built-in Spark functions. The whole plan is computed from keys and sizes before any text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.llm.corpus import join_documents, row_key
from shiftledger.llm.splitting_tree import split_quotas
from shiftledger.llm.text import text_or_empty, word_count
from shiftledger.operators.joins import join_null_safe
from shiftledger.operators.ordering import number_rows
from shiftledger.session import materialize, get_parallelism

# A prime larger than any block count, so multiplying by it modulo the count permutes the blocks.
_BLOCK_STRIDE = 2**61 - 1
_REPEATS_PER_ROW = 65_536


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence that is cycled over
    the sources in code point order, nulls last. The total word budget is ``budget`` times the corpus word count.
    Each target is capped at ``max_repeats`` times its source's word count, and the excess is redistributed to the
    other sources by weight. The shard count is chosen to limit each shard to about ``shard_docs`` documents, and is
    at least ``min_shards``.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget: float = 1.0
    max_repeats: int = 3
    block_docs: int = 8
    shard_docs: int = 8_192
    min_shards: int = 4
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan and shard assignments for a mix.

    ``documents`` has each input row's ``key``, ``repeat``, ``source``, ``size``, ``source_size`` and ``target``.
    ``draws`` has one row per sampled copy, with its ``key``, ``repeat``, ``shard`` and ``position`` in the shard.
    """

    documents: DataFrame
    draws: DataFrame
    shards: int


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Plan which documents to sample, how many times, and into which shards.

    Documents are never truncated, and each source is within half a document of its target. The plan is
    deterministic for the given rows and seed, regardless of partitioning. All ties are broken by hash.

    Null and empty texts have size 0 and are never sampled. Null sources and ids are treated as ordinary values.
    Duplicate rows count as separate documents, numbered by ``repeat``. Other columns may have any name and are only
    used to distinguish rows. Empty input produces an empty plan.
    """
    doc_sizes = materialize(_compute_document_sizes(docs))
    sources = _with_targets(_compute_source_weights(doc_sizes, config), config)
    documents = join_null_safe(doc_sizes, sources, ["source"], "inner")
    ranked_docs = materialize(_rank_randomly(documents.filter("size > 0"), config.seed))
    quotas = materialize(_compute_quotas(ranked_docs, config.block_docs))

    num_slots = (quotas.agg(F.sum("count")).first()[0] or 0) * config.block_docs
    num_shards = max(config.min_shards, math.ceil(num_slots / config.shard_docs))
    blocks = _assign_blocks_to_shards(quotas, num_shards, config.seed)
    copies = _explode_copies(ranked_docs, quotas, config.block_docs).join(
        blocks, ["kind", "block"]
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(config.seed), "kind", "slot"), "kind", "slot"
    )
    draws = copies.select(
        "key",
        "repeat",
        "shard",
        (F.row_number().over(shard_window) - 1).alias("position"),
    )
    return MixPlan(
        documents.select("key", "repeat", "source", "size", "source_size", "target"),
        draws,
        num_shards,
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Sample the rows of ``docs`` according to ``plan_mix``, with one partition per shuffled shard."""
    plan = plan_mix(docs, config)
    sharded = join_sampled_documents(plan, docs).repartitionById(
        plan.shards, F.col("shard").cast("int")
    )
    return sharded.sortWithinPartitions("position").select("document.*")


def join_sampled_documents(plan: MixPlan, docs: DataFrame) -> DataFrame:
    """Join each draw in the plan to its row in ``docs``, added as the ``document`` column.

    If any row is heavily duplicated, the join is salted to avoid skew: the text is first replicated to each batch
    of duplicates, so no single task produces every copy. This costs an extra shuffle and returns the same rows.
    """
    if plan.documents.filter(F.col("repeat") >= _REPEATS_PER_ROW).isEmpty():
        return join_documents(plan.draws, docs)
    salt = F.expr(f"repeat div {_REPEATS_PER_ROW}").alias("run")
    salted_keys = plan.documents.filter(F.col("repeat") % _REPEATS_PER_ROW == 0).select(
        "key", salt
    )
    return join_null_safe(
        plan.draws.select("*", salt),
        join_documents(salted_keys, docs),
        ["key", "run"],
        "inner",
    ).drop("run")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute word counts and number duplicate rows in batches, so heavily duplicated rows spread across tasks."""
    sizes = docs.select(
        row_key(docs),
        F.col("source").cast("string"),
        word_count(text_or_empty()).alias("size"),
    )
    batch_start = F.col("run")
    last_repeat = F.col("count") - 1
    return (
        sizes.groupBy(*sizes.columns)
        .count()
        .withColumn(
            "run", F.explode(F.sequence(F.lit(0), last_repeat, F.lit(_REPEATS_PER_ROW)))
        )
        .repartition("key", "run")
        .select(
            *sizes.columns,
            F.explode(
                F.sequence(
                    batch_start,
                    F.least(batch_start + _REPEATS_PER_ROW - 1, last_repeat),
                )
            ).alias("repeat"),
        )
    )


def _compute_source_weights(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, weight and index (``kind``). Supports any number of sources."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.lit(0).alias("corpus")
    )
    sources = number_rows(
        totals, [F.asc_nulls_last("source")], "kind", within=["corpus"], start=0
    ).drop("corpus")
    if isinstance(config.weights, Mapping):
        named_weights = {
            source: float(weight)
            for source, weight in config.weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit(list(named_weights.values())),
        )
        weight = F.when(F.isnull("source"), config.weights.get(None)).otherwise(
            F.try_element_at(weight_map, "source")
        )
    else:
        weight = F.lit(list(map(float, config.weights)))[
            F.col("kind") % len(config.weights)
        ]
    return materialize(sources.withColumn("weight", F.coalesce(weight, F.lit(0.0))))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target``, raising the words per unit of weight until the excess from capped sources is redistributed."""
    weight = F.col("weight")
    max_words = F.col("source_size") * config.max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * config.budget
            - F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words.cast("double"))
            )
        words_per_weight = remaining_words / uncapped_weight


def _rank_randomly(documents: DataFrame, seed: int) -> DataFrame:
    """Rank documents randomly within each source, adding ``rank``, ``words_before`` and the ``source_docs`` count.

    Each source is bucketed by the high bits of the random sort key. Running totals are computed per bucket and then
    offset by the totals of the preceding buckets.
    """
    bucket_bits = (4 * get_parallelism(documents.sparkSession)).bit_length()
    bucketed = documents.withColumn("lot", F.xxhash64(F.lit(seed), "key", "repeat"))
    bucketed = bucketed.withColumn("slice", F.shiftright("lot", 64 - bucket_bits))

    source_window = Window.partitionBy("kind").orderBy("slice")
    bucket_offsets = (
        bucketed.groupBy("kind", "slice")
        .agg(F.count("*").alias("docs"), F.sum("size").alias("words"))
        .select(
            "kind",
            "slice",
            (F.sum("docs").over(source_window) - F.col("docs")).alias("rank"),
            (F.sum("words").over(source_window) - F.col("words")).alias("words_before"),
            F.sum("docs").over(Window.partitionBy("kind")).alias("source_docs"),
        )
    )
    bucket_window = Window.partitionBy("kind", "slice").orderBy("lot", "key", "repeat")
    full_passes = F.floor(F.col("target") / F.col("source_size"))
    return bucketed.join(bucket_offsets, ["kind", "slice"]).select(
        "key",
        "repeat",
        "kind",
        "size",
        "source_docs",
        (F.col("rank") + F.row_number().over(bucket_window) - 1).alias("rank"),
        (
            F.col("words_before") + F.sum("size").over(bucket_window) - F.col("size")
        ).alias("words_before"),
        full_passes.alias("passes"),
        (F.col("target") - full_passes * F.col("source_size")).alias("last_pass_words"),
    )


def _compute_quotas(ranked_docs: DataFrame, block_docs: int) -> DataFrame:
    """Compute each source's quota as a ``count`` of blocks.

    After its full passes, a source contributes the ``leading`` documents that fit within the target, followed by
    the ``closer``: the remaining document that best fills the gap, if any brings the total nearer to the target.
    """
    remaining_words = F.col("last_pass_words") - F.col("words_before")
    size = F.col("size")
    gap = F.col("gap")
    cutoffs = ranked_docs.filter(
        (remaining_words >= 0) & (remaining_words < size)
    ).select(
        "kind",
        remaining_words.alias("gap"),
        F.col("rank").alias("leading"),
        (F.col("passes") * F.col("source_docs")).alias("in_passes"),
    )
    reduces_gap = (F.col("rank") >= F.col("leading")) & (size < 2 * gap)
    best_fit_rank = F.min(F.when(reduces_gap, F.struct(F.abs(size - gap), "rank")))[
        "rank"
    ]
    num_slots = (
        F.col("in_passes") + F.col("leading") + F.isnotnull("closer").cast("int")
    )
    return (
        join_null_safe(ranked_docs, cutoffs, ["kind"], "inner")
        .groupBy("kind", "leading", "in_passes")
        .agg(best_fit_rank.alias("closer"))
        .select(
            "kind", "leading", "closer", F.ceil(num_slots / block_docs).alias("count")
        )
    )


def _explode_copies(
    ranked_docs: DataFrame, quotas: DataFrame, block_docs: int
) -> DataFrame:
    """Return one row per sampled copy of a document, with its ``slot`` and ``block`` in the source's stream."""
    rank, leading = F.col("rank"), F.col("leading")
    is_in_prefix = (F.col("pass") < F.col("passes")) | (rank < leading)
    position_in_pass = F.when(is_in_prefix, rank).when(rank == F.col("closer"), leading)
    return (
        ranked_docs.join(quotas, "kind")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), "passes")))
        .select(
            "key",
            "repeat",
            "kind",
            (F.col("pass") * F.col("source_docs") + position_in_pass).alias("slot"),
        )
        .dropna(subset="slot")
        .withColumn("block", F.expr(f"slot div {block_docs}"))
    )


def _assign_blocks_to_shards(
    quotas: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Assign each ``block`` of each source to exactly one ``shard``."""
    draw_indices = F.sequence("first", F.col("first") + F.col("count") - 1)
    strided_index = F.col("turn").cast("decimal(18, 0)") * _BLOCK_STRIDE + F.xxhash64(
        F.lit(seed), "kind"
    )
    return (
        split_quotas(quotas.select("kind", "count"), num_shards, seed)
        .join(quotas.select("kind", F.col("count").alias("quota")), "kind")
        .withColumn("turn", F.explode(draw_indices))
        .select(
            "shard",
            "kind",
            F.pmod(strided_index, F.col("quota")).cast("long").alias("block"),
        )
    )
