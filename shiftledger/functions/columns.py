"""Helpers for referencing columns by name, including in tables whose schema is not known in advance."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Built = TypeVar("Built")

# By default Spark omits nulls and truncates timestamps to milliseconds, so distinct rows could serialize identically.
_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def or_by_name(build: Callable[..., Built]) -> Callable[..., Built]:
    """Decorate a column function to also accept a column name, caching the expression built for each name.

    Each expression node requires a JVM call, so rebuilding a large expression for every micro-batch would
    take longer than executing it.
    """

    @lru_cache
    def build_cached(context: SparkContext, name: str, *args, **kwargs) -> Built:
        return build(F.col(name), *args, **kwargs)

    @wraps(build)
    def wrapper(column: Column | str, *args, **kwargs) -> Built:
        if isinstance(column, str):
            return build_cached(SparkContext.getOrCreate(), column, *args, **kwargs)
        return build(column, *args, **kwargs)

    return wrapper


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` for ``withColumn`` so that the optimizer does not inline it into downstream filters."""
    return F.explode(F.array(value))


def quoted(name: str) -> str:
    """Quote ``name`` as an identifier, so that it may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def row_fingerprint(columns: Iterable[str]) -> Column:
    """Serialize the columns as a JSON object. Two rows match if and only if they are equal in those columns."""
    return F.to_json(F.struct(*map(quoted, columns)), _LOSSLESS_JSON)


def row_hash(columns: Iterable[str], salt: str = "") -> Column:
    """Return a 64-bit hash of the columns. Spark's hash skips nulls, so each column's null flag is hashed too."""
    quoted_names = [quoted(name) for name in columns]
    return F.xxhash64(F.lit(salt), *quoted_names, *map(F.isnull, quoted_names))
