"""Join operators that Spark does not provide out of the box."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.columns import quoted
from shiftledger.operators.bloom import BloomFilter
from shiftledger.schemas import NULL_SENTINEL
from shiftledger.session import materialize

# Broadcast threshold: this many 8-byte hashes produce a hash table of about 100 MB.
BROADCAST_CODES = 2_000_000
# Up to this many hashes are broadcast directly, which avoids the job that builds a Bloom filter.
LISTED_CODES = 10_000
# One byte per hash gives a false positive rate of about 1 in 30.
CODES_PER_WORD = 8
_MOST_WORDS = 4_000_000

# Types for which equal values are guaranteed to have equal hashes.
HASHED_TYPES = (
    "string",
    "bigint",
    "int",
    "boolean",
    "date",
    "timestamp",
    "timestamp_ntz",
)


def join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows`` to a table with one row per key, without duplicating the join key columns.

    ``rows`` may be skewed. The null-safe condition forces a separate shuffle on both sides, even when
    ``lookup`` comes directly from an aggregate. Adaptive query execution needs those shuffles to split a hot key.
    """
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_condition = [
        F.col(quoted(key)).eqNullSafe(F.col(alias))
        for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized numeric table if it has at most ``BROADCAST_CODES`` rows.

    Without the hint, Spark's size estimate tends to shuffle the large side of the join, however narrow ``df`` is.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_CODES else df


def hash_keys(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. Null strings are hashed as the sentinel, to match merged audits."""
    dtypes = dict(rows.dtypes)
    key_exprs = [
        (
            f"coalesce({quoted(key)}, '{NULL_SENTINEL}')"
            if dtypes[key] == "string"
            else quoted(key)
        )
        for key in keys
    ]
    return F.expr(f"xxhash64({', '.join(key_exprs)})")


class KeySet:
    """The ``hash_keys`` values of a batch, used to filter a much larger table to the batch's keys.

    ``codes`` has one column and at most ``size`` rows. Up to ``BROADCAST_CODES`` rows it is broadcast and the
    large table is not shuffled; above that, a regular join is used. Hash collisions can match keys outside
    the batch, so downstream logic must be correct for any key.
    """

    def __init__(self, codes: DataFrame, size: int) -> None:
        codes = codes.toDF("_code")
        self._codes = (
            F.broadcast(codes) if size <= BROADCAST_CODES else codes.distinct()
        )

    def keep(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key hash is in the set."""
        return self._join(rows, keys, "left_semi")

    def drop(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows that ``keep`` filters out."""
        return self._join(rows, keys, "left_anti")

    def _join(self, rows: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        return join_null_safe(
            rows.withColumn("_code", hash_keys(rows, keys)), self._codes, ["_code"], how
        ).drop("_code")


class KeyBloomFilter:
    """Like ``KeySet``, but always broadcast as a size-capped Bloom filter, so the large table is never shuffled.

    A false positive matches all rows of that key. The false positive rate rises once the filter reaches its size cap.
    """

    def __init__(self, codes: DataFrame, size: int) -> None:
        self._shape = BloomFilter(
            ["_code"], min(size // CODES_PER_WORD + 1, _MOST_WORDS)
        )
        self._words = F.broadcast(materialize(self._shape.words(codes.toDF("_code"))))

    def keep(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return self._screen(rows, keys).filter("_picked").drop("_picked")

    def drop(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows that ``keep`` filters out."""
        return self._screen(rows, keys).filter("not _picked").drop("_picked")

    def _screen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self._shape.screen(
            rows.withColumn("_code", hash_keys(rows, keys)), self._words, "_picked"
        ).drop("_code")


def build_key_filter(codes: DataFrame, size: int) -> KeySet | KeyBloomFilter:
    """Build a key filter from at most ``size`` hashes. Applying it never shuffles the filtered table, at any size."""
    return KeySet(codes, size) if size <= LISTED_CODES else KeyBloomFilter(codes, size)


def split_match_candidates(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into those that may match ``other_df`` on ``keys`` and those that cannot.

    Both inputs are evaluated more than once, so they must be deterministic.
    """
    other_dtypes = set(other_df.dtypes)
    hashable_keys = [
        name
        for name, dtype in rows.dtypes
        if name in keys and dtype in HASHED_TYPES and (name, dtype) in other_dtypes
    ]
    if not hashable_keys:
        return rows, rows.limit(0)
    key_filter = build_key_filter(
        other_df.select(hash_keys(other_df, hashable_keys)), other_df.count()
    )
    return key_filter.keep(rows, hashable_keys), key_filter.drop(rows, hashable_keys)


def lookup_as_of(
    queries: DataFrame, timeline: DataFrame, key: str, day: str
) -> DataFrame:
    """Run a backward and forward as-of lookup, returning one row per distinct key and day in ``queries``.

    ``before`` is the key's last ``timeline`` row on or before the day and ``after`` its first on or after
    it, each as a struct or null. ``timeline`` must have one row per key and day. Queries are deduplicated
    before the union, so the window size is bounded by the number of calendar days, even for a hot key.
    """
    entries = timeline.select(key, day, F.struct(*timeline.columns).alias("entry"))
    distinct_queries = (
        queries.select(key, day).dropna().distinct().withColumn("asked", F.lit(True))
    )
    combined = entries.unionByName(distinct_queries, allowMissingColumns=True)
    window = Window.partitionBy(key).orderBy(day, "asked")
    before = F.last("entry", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_neighbours = combined.withColumns(
        {"before": before, "next": F.expr("lead(entry) ignore nulls").over(window)}
    )
    after = F.when(F.col("before")[day] == F.col(day), F.col("before")).otherwise(
        F.col("next")
    )
    return with_neighbours.filter("asked").select(
        key, day, "before", after.alias("after")
    )
