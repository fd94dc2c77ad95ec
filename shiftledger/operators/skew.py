"""Detect skewed keys and process them with a separate plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import quoted
from shiftledger.operators import Transform
from shiftledger.operators.shuffles import DayRangePartitioner, repartition_by_range

# Approximate row count at which a key is skewed. Sampling misses a key five times this size once in 10^22 runs.
CROWD_ROWS = 20_000
_SIGHTINGS_OF_A_CROWD = 20
_MOST_LISTED_KEYS = 20_000


def crowded_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a non-nullable predicate that matches all rows of the skewed keys, or None if no key is skewed.

    Row counts are estimated from a sample of the key columns, so only use the predicate to choose between
    equivalent plans. If there are too many skewed keys to list, every key is treated as skewed.
    """
    hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    sampled = rows.selectExpr(f"{hash_sql} as code").sample(
        min(_SIGHTINGS_OF_A_CROWD / CROWD_ROWS, 1.0), seed=0
    )
    skewed_counts = (
        sampled.groupBy("code").count().filter(F.col("count") >= _SIGHTINGS_OF_A_CROWD)
    )
    skewed_hashes = [
        str(row.code)
        for row in skewed_counts.orderBy("code").take(_MOST_LISTED_KEYS + 1)
    ]
    if len(skewed_hashes) > _MOST_LISTED_KEYS:
        return F.lit(True)
    return (
        F.expr(f"{hash_sql} in ({', '.join(skewed_hashes)})") if skewed_hashes else None
    )


def merge_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    merge_regular: Transform,
    merge_skewed: Transform,
    is_skewed: bool | None = None,
    range_key: str | None = None,
    partitioner: DayRangePartitioner | None = None,
) -> DataFrame:
    """Merge the rows that share ``keys``, choosing between two equivalent transforms based on skew.

    ``merge_regular`` receives rows partitioned by key, in one shuffle that later steps on the same keys can reuse.
    ``merge_skewed`` receives the rows of skewed keys unshuffled, so it can pre-aggregate them by value.
    Callers that have already split the two pass ``is_skewed`` to say which kind ``rows`` holds, and can join the
    result without another shuffle. Otherwise rows are range-partitioned by ``range_key``, if it is one of the keys.
    With ``partitioner``, the keys must be a staff id and a work day, and it partitions the non-skewed rows.
    """

    def repartition_by_key(df: DataFrame) -> DataFrame:
        if partitioner:
            return partitioner.gather(df, *keys)
        if is_skewed is None and range_key in keys:
            return repartition_by_range(
                df, list(dict.fromkeys([range_key, *keys])), df.count()
            )
        return df.repartition(*map(quoted, keys))

    if is_skewed is None and (skew_condition := crowded_keys(rows, keys)) is not None:
        return merge_regular(
            repartition_by_key(rows.filter(~skew_condition))
        ).unionByName(merge_skewed(rows.filter(skew_condition)))
    return merge_skewed(rows) if is_skewed else merge_regular(repartition_by_key(rows))
