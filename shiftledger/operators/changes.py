"""Detect changes between two versions of a table that has no duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import quoted, row_hash
from shiftledger.operators.joins import join_null_safe, split_match_candidates


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows present in only one version, with ``change_type`` set to ``removed`` or ``added``.

    New rows are shuffled only if they might match an old row.
    """
    columns = [quoted(name) for name in new_df.columns]
    candidates_df, added_df = split_match_candidates(new_df, old_df, new_df.columns)
    weighted_df = old_df.withColumn("_weight", F.lit(-1)).unionByName(
        candidates_df.withColumn("_weight", F.lit(1))
    )
    net_weight = F.col("_balance")
    return (
        weighted_df.groupBy(*columns)
        .agg(F.sum("_weight").alias("_balance"))
        .filter(net_weight != 0)
        .select(
            *columns,
            F.when(net_weight > 0, "added").otherwise("removed").alias("change_type"),
        )
        .union(added_df.withColumn("change_type", F.lit("added")))
    )


def find_mismatched_days(
    stored_df: DataFrame, expected_df: DataFrame, date_col: str
) -> DataFrame:
    """Return the dates on which two tables differ, with each table's row count for that date.

    Each side is reduced to a count and a sum of row hashes per day, so only partial aggregates are shuffled.
    """
    sides = {"stored_rows": (stored_df, 1), "expected_rows": (expected_df, -1)}
    checksum = row_hash(stored_df.columns).cast("decimal(28,0)")
    signed_dfs = [
        df.select(
            F.col(date_col).alias("work_date"),
            F.lit(sign).alias("sign"),
            (checksum * sign).alias("checksum"),
        )
        for df, sign in sides.values()
    ]
    counts = [
        F.count_if(F.col("sign") == sign).alias(name)
        for name, (_, sign) in sides.items()
    ]
    daily_df = (
        reduce(DataFrame.union, signed_dfs)
        .groupBy("work_date")
        .agg(*counts, F.sum("checksum").alias("balance"))
    )
    return daily_df.filter("balance != 0 or stored_rows != expected_rows").drop(
        "balance"
    )


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``new_df`` with a new key (``inserted``) or changed values (``updated``).

    New rows are joined only if their key might exist in ``old_df``.
    """
    candidates_df, inserted_df = split_match_candidates(new_df, old_df, keys)
    values = F.struct(*(quoted(name) for name in old_df.columns if name not in keys))
    joined_df = join_null_safe(
        candidates_df, old_df.select(*keys, values.alias("_old")), keys
    )
    change_type = F.when(F.col("_old").isNull(), "inserted").otherwise("updated")
    changed_df = (
        joined_df.filter(~F.col("_old").eqNullSafe(values))
        .withColumn("change_type", change_type)
        .drop("_old")
    )
    return changed_df.union(inserted_df.withColumn("change_type", F.lit("inserted")))
