"""Column expressions for text processing. Whitespace means the space and the characters from tab to carriage return."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per array element when used inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the named column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""

    def to_lower(value: Column) -> Column:
        translated = F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
        # Fast path: on pure ASCII, ``lower`` matches ``translate`` and is many times faster.
        return F.when(
            F.octet_length(value) == F.length(value), F.lower(value)
        ).otherwise(translated)

    return let(text, to_lower)


def words(text: Column) -> Column:
    """Split ``text`` into whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited words in ``text``."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def shingle_hashes(text: Column, shingle_words: int) -> Column:
    """Return the XXH64 hash of every ``shingle_words`` consecutive words, joined by spaces.

    A shorter text produces a single shingle, and a text without words produces an empty array.
    """

    def hash_shingles(tokens: Column) -> Column:
        def build_shingle(start: Column) -> Column:
            return F.concat_ws(
                " ", *(F.get(tokens, start + offset) for offset in range(shingle_words))
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(tokens) - shingle_words, F.lit(0))
        )
        return F.when(
            F.size(tokens) > 0,
            F.transform(starts, lambda i: F.xxhash64(build_shingle(i))),
        ).otherwise(F.array())

    return let(words(text), hash_shingles)
