"""Parsing and normalization of the exports' string fields: subjects, staff ids, punch lists and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.columns import or_by_name

# A subject is a name followed by the staff id in brackets, on one line.
_SUBJECT = r"\A[^\n]* \[[0-9]+\]\z"

# The extra character produced when a UTF-8 no-break space is decoded as Latin-1.
MOJIBAKE = "Â"

# Unicode whitespace, plus the four ASCII separator control characters.
_WHITE_SPACE = r"(?U)[\s\x1c-\x1f]+"

_PLAIN_ID = r"\A *[0-9]{1,18}(?:\.0*)? *\z"
_DECIMAL_ID = (
    r"\A *([+-]?)(?=\.?[0-9])([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))? *\z"
)
_MAX_TRAILING_ZEROS = 18


@or_by_name
def split_subject(subject: Column) -> dict[str, Column]:
    """Split ``name [id]`` at the last bracket into ``subject_name`` and ``cascade_id``, or nulls if malformed."""
    is_match = subject.rlike(_SUBJECT)
    suffix = F.substring_index(subject, " [", -1)
    return {
        "subject_name": F.when(
            is_match, F.left(subject, F.length(subject) - F.length(suffix) - len(" ["))
        ),
        "cascade_id": F.when(
            is_match, F.substring_index(suffix, "]", 1).try_cast("bigint")
        ),
    }


def strip_mojibake(text: Column) -> Column:
    """Remove the artifacts left by incorrectly decoded no-break spaces."""
    return F.replace(text, F.lit(MOJIBAKE))


def normalize_punches(text: Column) -> Column:
    """Normalize ``08:00  17:00`` to ``0800 1700``. Nulls are preserved, and the times are not validated."""
    return F.replace(F.trim(F.regexp_replace(text, _WHITE_SPACE, " ")), F.lit(":"))


@or_by_name
def coerce_id(text: Column) -> Column:
    """Parse a staff id in any decimal notation (``007``, ``12.0``, ``1e3``); null unless it is a 64-bit integer.

    The less common formats are parsed by shifting the decimal point in the string, because a cast to double or
    decimal would round a long fraction to another staff member's id.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_ID, group) for group in (1, 2, 3, 4)
    )
    digits = F.rtrim(F.concat(integer_part, fraction), F.lit("0"))
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    trailing_zeros = power + F.length(integer_part) - F.length(digits)
    expanded = F.concat(sign, digits, F.repeat(F.lit("0"), trailing_zeros.cast("int")))
    return (
        F.when(
            text.rlike(_PLAIN_ID), F.substring_index(text, ".", 1).try_cast("bigint")
        )
        .when(~text.rlike(_DECIMAL_ID), None)
        .when(digits == "", 0)
        .when(
            trailing_zeros.between(0, _MAX_TRAILING_ZEROS), expanded.try_cast("bigint")
        )
    )


def as_text(value: Column) -> Column:
    """Cast a value to string, matching the format of staff ids in the lookup table."""
    return value.cast("string")


@or_by_name
def has_text(text: Column) -> Column:
    """Return whether a string is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


@or_by_name
def comparable_name(name: Column) -> Column:
    """Normalize a name for comparison by trimming it, collapsing repeated spaces and lowercasing."""
    return F.lower(F.regexp_replace(F.trim(name), " {2,}", " "))


def words(text: Column) -> Column:
    """Tokenize text in any script into distinct lowercase words, excluding numbers and single letters."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]{2,}"), 0)
    )
