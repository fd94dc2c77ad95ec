"""Exact similarity joins that avoid an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.operators.joins import join_null_safe
from shiftledger.session import materialize, get_parallelism

MAX_EDITS = 2
SIGNATURE_SKEW_THRESHOLD = 500

_SEGMENT_COUNTS = (3, 6, 12)
_OWNERS_PER_TILE = 500


def fuzzy_match_names(
    query_names: DataFrame,
    known_names: DataFrame,
    blocking_key: str,
    skew_threshold: int = SIGNATURE_SKEW_THRESHOLD,
) -> DataFrame:
    """Match each query ``name`` to every ``known_name`` within two edits in the same block, adding the ``distance``.

    A known name is split into three segments, and two edits can affect at most two of them. Names are therefore joined
    on a signature of the known name's length and the text left after omitting any two segments, which misses no match.
    If more than ``skew_threshold`` known names share a signature, as numbered names do, its names are split into twice
    as many segments instead. Signatures that are still skewed at twelve segments are salted across tasks.
    """
    join_keys = [blocking_key, "signature"]
    distance = F.levenshtein("name", "known_name", MAX_EDITS)

    def find_matches(probes: DataFrame, index: DataFrame, keys: list[str]) -> DataFrame:
        candidates = probes.join(index.withColumnRenamed("name", "known_name"), keys)
        return candidates.filter(distance >= 0).select(
            blocking_key, "name", "known_name"
        )

    matches = []
    for num_segments in _SEGMENT_COUNTS:
        probes, index = _build_signatures(
            query_names, blocking_key, num_segments, MAX_EDITS
        ), _build_signatures(known_names, blocking_key, num_segments, 0)
        skewed_signatures = materialize(
            index.groupBy(*join_keys).count().filter(F.col("count") > skew_threshold)
        )
        matches.append(
            find_matches(
                probes.join(skewed_signatures, join_keys, "left_anti"), index, join_keys
            )
        )
        if skewed_signatures.isEmpty():
            break
        query_names, known_names = (
            materialize(side.join(skewed_signatures, join_keys))
            for side in (probes, index)
        )
    else:
        num_salts = F.ceil(F.col("count") / skew_threshold)
        probes = query_names.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        probes = probes.repartition(
            get_parallelism(query_names.sparkSession), *join_keys, "tile"
        )
        matches.append(
            find_matches(
                probes,
                known_names.withColumn("tile", F.pmod(F.xxhash64("name"), num_salts)),
                [*join_keys, "tile"],
            )
        )
    return reduce(DataFrame.union, matches).distinct().withColumn("distance", distance)


def _build_signatures(
    names: DataFrame, blocking_key: str, num_segments: int, max_shift: int
) -> DataFrame:
    """Build one signature per pair of omitted segments and per change in their lengths, up to ``max_shift`` in total."""
    distinct_names = (
        names.select(blocking_key, "name")
        .distinct()
        .repartition(get_parallelism(names.sparkSession))
    )
    variants = (
        distinct_names.selectExpr(
            "*", f"explode(sequence(0, {num_segments - 2})) as first"
        )
        .selectExpr("*", f"explode(sequence(first + 1, {num_segments - 1})) as second")
        .selectExpr("*", f"explode(sequence(-{max_shift}, {max_shift})) as shift")
        .selectExpr(
            "*",
            f"explode(sequence(abs(shift) - {max_shift}, {max_shift} - abs(shift))) as second_shift",
        )
    )
    first = F.col("first")
    second = F.col("second")
    shift = F.col("shift")
    total_shift = shift + F.col("second_shift")
    known_length = F.length("name") - total_shift

    def extract_segments(start: Column, stop: Column, offset: Column) -> Column:
        begin, end = (
            (known_length * segment_index / num_segments).cast("int")
            for segment_index in (start, stop)
        )
        return F.substr(F.col("name"), begin + offset + 1, end - begin)

    substrings = (
        extract_segments(F.lit(0), first, F.lit(0)),
        extract_segments(first + 1, second, shift),
        extract_segments(second + 1, F.lit(num_segments), total_shift),
    )
    # Adjacent omitted segments have no text between them, so it does not matter which one changed length.
    distinct_variants = variants.filter((second > first + 1) | (shift == 0))
    return distinct_variants.select(
        blocking_key,
        "name",
        F.xxhash64(known_length, first, second, *substrings).alias("signature"),
    )


def find_frequent_pairs(
    df: DataFrame, owner: str, day: str, traits: Sequence[str], min_days: int
) -> DataFrame:
    """Find the pairs of owners that have the same ``traits`` on at least ``min_days`` days.

    Returns ``lower`` and ``higher`` owner, ``matching_days``, ``first_day`` and ``last_day``. Uses prefix
    filtering (Chaudhuri et al., 2006): with each owner's tokens sorted by ascending frequency, a qualifying pair
    must share a token before either owner's last ``min_days - 1`` days. The suffix tokens, which are the most
    frequent, generate no candidate pairs and are only used to verify candidates generated by a rarer token.
    """
    token_cols = [day, *traits]
    owner_tokens = df.select(F.col(owner).alias("owner"), *token_cols).distinct()
    token_counts = (
        owner_tokens.groupBy(*token_cols)
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    # Replace the trait columns with a surrogate key from here on.
    encoded_token = F.struct(
        "holders", day, F.monotonically_increasing_id().alias("number")
    ).alias("token")
    token_lookup = materialize(token_counts.select(*token_cols, encoded_token))
    shared_tokens = materialize(
        join_null_safe(owner_tokens, token_lookup, token_cols, "inner").select(
            "owner", "token"
        )
    )

    frequency_window = Window.partitionBy("owner").orderBy(F.desc("limit"))
    prefix_limits = (
        shared_tokens.groupBy("owner", f"token.{day}")
        .agg(F.max("token").alias("limit"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") == min_days)
    )
    tokens_with_limits = materialize(
        join_null_safe(
            shared_tokens, prefix_limits.select("owner", "limit"), ["owner"], "inner"
        )
    )

    # Only one row per pair is materialized, and its set of days is bounded by the number of calendar days.
    pair_keys = ["owner", "partner"]
    day_set = F.collect_set(f"token.{day}")
    candidates = materialize(
        _generate_pairs_by_token(tokens_with_limits.filter("token <= limit"))
        .groupBy(*pair_keys)
        .agg(day_set.alias("days"))
    )
    # A pair's remaining matches come after the lower of its two prefix limits, which belongs to ``owner``.
    suffix_matches = (
        candidates.select(*pair_keys)
        .join(tokens_with_limits.filter("token > limit").drop("limit"), "owner")
        .join(
            tokens_with_limits.select(F.col("owner").alias("partner"), "token"),
            ["partner", "token"],
            "left_semi",
        )
        .groupBy(*pair_keys)
        .agg(day_set.alias("more_days"))
    )
    matched_days = F.coalesce(F.array_union("days", "more_days"), "days")
    return (
        candidates.join(suffix_matches, pair_keys, "left")
        .filter(F.size(matched_days) >= min_days)
        .select(
            F.least(*pair_keys).alias("lower"),
            F.greatest(*pair_keys).alias("higher"),
            F.size(matched_days).cast("bigint").alias("matching_days"),
            F.array_min(matched_days).alias("first_day"),
            F.array_max(matched_days).alias("last_day"),
        )
    )


def _generate_pairs_by_token(owner_tokens: DataFrame) -> DataFrame:
    """Self-join owners on token, salting frequent tokens so that no single task generates all of a token's pairs."""
    num_salts = F.ceil(F.col("token.holders") / _OWNERS_PER_TILE)
    sort_key = F.struct("limit", "owner")
    num_partitions = get_parallelism(owner_tokens.sparkSession)
    salted = owner_tokens.select(
        "token",
        F.pmod(F.xxhash64("owner"), num_salts).alias("tile"),
        sort_key.alias("one"),
    )
    replicated = owner_tokens.select(
        "token",
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("tile"),
        sort_key.alias("other"),
    )
    pairs = (
        salted.repartition(num_partitions, "token", "tile")
        .join(replicated, ["token", "tile"])
        .filter("one < other")
    )
    return pairs.select(
        F.col("one.owner").alias("owner"),
        F.col("other.owner").alias("partner"),
        "token",
    )
