"""Arithmetic on a stored punch list such as ``0800 1200 1230 1700``.

Punches alternate between in and out. A time of day below the one before it falls on the next calendar day,
so the step from one punch to the next is always their difference modulo 24 hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.columns import or_by_name

MINUTES_PER_DAY = 1440

_HHMM = "(?:[01][0-9]|2[0-3])[0-5][0-9]"
_PUNCH_AFTER_SPACE = f" ({_HHMM})(?![^ ])"


def is_punch(text: Column) -> Column:
    """Return whether the whole string is a single valid ``HHMM`` time."""
    return text.rlike(rf"\A{_HHMM}\z")


@or_by_name
def piece_count(clockings: Column) -> Column:
    """Count the space-separated tokens in a punch list, including invalid ones."""
    return F.regexp_count(clockings, F.lit("[^ ]+"))


@or_by_name
def valid_punches(clockings: Column) -> Column:
    """Extract the tokens that are valid times as a string array, preserving order."""
    return F.regexp_extract_all(
        F.concat(F.lit(" "), clockings), F.lit(_PUNCH_AFTER_SPACE)
    )


def minute_of_day(punch: Column) -> Column:
    """Convert a valid ``HHMM`` string or number to minutes since midnight."""
    hhmm = punch.try_cast("bigint")
    return hhmm - 40 * F.call_function("div", hhmm, F.lit(100))


@or_by_name
def punch_steps(punches: Column) -> Column:
    """Map an array of ``HHMM`` numbers to the minutes since the previous punch, or since midnight for the first."""

    def elapsed_minutes(punch: Column, previous: Column) -> Column:
        return F.pmod(minute_of_day(punch) - minute_of_day(previous), MINUTES_PER_DAY)

    return F.zip_with(
        punches,
        F.slice(F.array_prepend(punches, F.lit(0)), 1, F.size(punches)),
        elapsed_minutes,
    )


@or_by_name
def total_minutes(steps: Column) -> Column:
    """Sum the steps. Over all of a day's steps, this is the last punch's offset from the start of the day."""
    return F.aggregate(steps, F.lit(0).cast("bigint"), lambda acc, step: acc + step)


@or_by_name
def worked_minutes(steps: Column) -> Column:
    """Return the total duration of the in/out pairs, ignoring a trailing unpaired punch."""
    return total_minutes(F.filter(steps, lambda _, index: index % 2 == 1))


@or_by_name
def breaks(steps: Column) -> Column:
    """Return the duration of each gap between consecutive in/out pairs."""
    inner_steps = F.slice(steps, 2, F.greatest(F.size(steps) - 2, F.lit(0)))
    return F.filter(inner_steps, lambda _, index: index % 2 == 1)


@or_by_name
def double_punches(steps: Column) -> Column:
    """Count the punches that are at most one minute after the previous punch."""
    return F.size(F.filter(steps, lambda step, index: (index > 0) & (step <= 1)))


def wrap_minute_difference(minutes: Column) -> Column:
    """Wrap a difference between two times of day into the range -720 to 719 minutes."""
    half_day = MINUTES_PER_DAY // 2
    return F.pmod(minutes + half_day, MINUTES_PER_DAY) - half_day


def punch_delta_minutes(old_punch: Column, new_punch: Column) -> Column:
    """Return the change to an edited punch in minutes, negative if it moved earlier."""
    return wrap_minute_difference(minute_of_day(new_punch) - minute_of_day(old_punch))
