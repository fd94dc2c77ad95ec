"""Order-dependent aggregations.

``collect_sorted`` collects rows in an explicit sort order, so results do not depend on partitioning. The
``concat`` functions join an ordered array into a single string.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.columns import or_by_name
from shiftledger.schemas import NULL_SENTINEL, SEPARATOR

_NULL_AGE_SENTINEL = 10**17
_SEQ_UPPER_BOUND = Decimal(10**20)


def age_sort_key(time: Column) -> Column:
    """Return a numeric sort key that orders a date or timestamp descending, with nulls last."""
    micros = F.timestamp_diff(
        "microsecond", time.cast("timestamp_ntz"), F.expr("timestamp_ntz'1970-01-01'")
    )
    time_to_epoch = F.when(
        F.typeof(time) == "date", -F.unix_date(time.cast("date"))
    ).otherwise(micros)
    return F.coalesce(time_to_epoch, F.lit(_NULL_AGE_SENTINEL))


def recency_sort_key(time: Column, seq: Column) -> Column:
    """Return a sort key that orders by ``age_sort_key(time)``, breaking ties by ``seq``.

    The key is a single number rather than a struct, so that ``min`` over it stays a hash aggregate.
    """
    return age_sort_key(time).cast("decimal(18,0)") * F.lit(_SEQ_UPPER_BOUND) + seq


def first_named_attributes(attributes: Column, name: Column, seq: Column) -> Column:
    """Return the ``attributes`` of the group's first row with a non-empty name, falling back to its last row."""
    return F.coalesce(
        F.min_by(attributes, F.when(name != "", seq)), F.max_by(attributes, seq)
    )


def collect_sorted(*columns: Column | str) -> Column:
    """Collect a group of bounded size into an array of structs, sorted by the leading ``columns``."""
    return F.sort_array(F.collect_list(F.struct(*columns)))


@or_by_name
def concat_all(texts: Column, separator: str = SEPARATOR) -> Column:
    """Concatenate non-empty strings in order, keeping duplicates. Return an empty string if there are none."""
    return F.array_join(F.array_remove(texts, ""), separator)


@or_by_name
def concat_distinct(texts: Column, separator: str = SEPARATOR) -> Column:
    """Concatenate distinct non-empty strings in first-seen order. Return an empty string if there are none."""
    return concat_all(F.array_distinct(texts), separator)


@or_by_name
def concat_changes(
    texts: Column, separator: str = SEPARATOR, sentinel: str = NULL_SENTINEL
) -> Column:
    """Concatenate distinct strings in first-seen order, excluding the sentinel.

    The empty string counts as a value here, but an empty result is replaced with the sentinel.
    """
    joined = F.array_join(F.array_distinct(F.array_remove(texts, sentinel)), separator)
    return F.coalesce(F.nullif(joined, F.lit("")), F.lit(sentinel))
