"""Date and time parsing for the exports, and fiscal calendar expressions.

Malformed input parses to null regardless of ANSI mode, and results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date
from functools import wraps

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.columns import Built, or_by_name
from shiftledger.schemas import FISCAL_YEAR_START

# Session config key that sets the fiscal year start for every job, as MM-DD (e.g. "04-06").
FISCAL_YEAR_SETTING = "spark.shiftledger.fiscalYearStart"
_FISCAL_START_OVERRIDE: ContextVar[tuple[int, int] | None] = ContextVar(
    "fiscal_year_start", default=None
)

# Work days look like "Mon 12/05/25". Two-digit years of 69 and above map to 19xx.
_SHORT_DATE = r"\A[^0-9]*([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
_TWO_DIGIT_YEAR_PIVOT = "69"

# Action times look like "13 May 2025, 10:15:00".
_ACTION_TIME = r"\A[0-9]{1,2} [A-Za-z]{3} (?!0000)[0-9]{4}, (?:[01]?[0-9]|2[0-3])(?::[0-5]?[0-9]){2}\z"
_ACTION_DAY_FORMAT = "d MMM yyyy"

# Week 1 starts on the Monday this many days before the fiscal year's first Friday.
_DAYS_BEFORE_FIRST_FRIDAY = 11


def strip_date_prefix(text: Column) -> Column:
    """Strip everything before the first digit, such as a weekday."""
    return F.regexp_replace(text, r"\A[^0-9]+", "")


@or_by_name
def parse_short_date(text: Column) -> Column:
    """Parse a ``d/M/yy`` date, ignoring any non-digit prefix. Return null if the date is invalid."""
    century = F.when(F.substring(text, -2, 2) >= _TWO_DIGIT_YEAR_PIVOT, "19").otherwise(
        "20"
    )
    ymd_text = F.concat(century, F.regexp_replace(text, _SHORT_DATE, "$3-$2-$1"))
    return F.when(text.rlike(_SHORT_DATE), ymd_text).try_cast("date")


@or_by_name
def parse_action_day(text: Column) -> Column:
    """Parse the date from an action time. Return null unless the whole string, including the time, is valid."""
    return F.when(
        text.rlike(_ACTION_TIME),
        F.try_to_date(F.substring_index(text, ",", 1), _ACTION_DAY_FORMAT),
    )


@or_by_name
def parse_action_time(text: Column) -> Column:
    """Parse an action time, including its time of day, as ``timestamp_ntz``."""
    time_of_day = F.substring_index(text, ",", -1)
    return F.concat(iso_date(parse_action_day(text)), time_of_day).try_cast(
        "timestamp_ntz"
    )


def iso_date(day: Column) -> Column:
    """Format a date or timestamp as a ``yyyy-MM-dd`` string."""
    return day.cast("date").cast("string")


def at_midnight(day: Column) -> Column:
    """Return the start of ``day`` as ``timestamp_ntz``."""
    return day.cast("timestamp_ntz")


def timestamp_at_minute(day: Column, minutes: Column) -> Column:
    """Return the wall-clock timestamp ``minutes`` after the start of ``day``."""
    return at_midnight(day) + F.make_dt_interval(mins=minutes.cast("int"))


@contextmanager
def fiscal_years_from(starts: tuple[int, int]) -> Iterator[None]:
    """Override the fiscal year start (month, day) for the enclosed batch jobs. Other threads are unaffected."""
    token = _FISCAL_START_OVERRIDE.set(starts)
    try:
        yield
    finally:
        _FISCAL_START_OVERRIDE.reset(token)


def current_fiscal_start() -> tuple[int, int]:
    """Return the fiscal year start (month, day) from the run's override, else the session config, else 6 April."""
    if starts := _FISCAL_START_OVERRIDE.get():
        return starts
    if setting := SparkSession.active().conf.get(FISCAL_YEAR_SETTING, None):
        first_day = date.fromisoformat(f"2001-{setting}")
        return first_day.month, first_day.day
    return FISCAL_YEAR_START


def _with_default_fiscal_start(
    build: Callable[[Column, tuple[int, int]], Built],
) -> Callable[..., Built]:
    """Decorate a function so that ``starts`` defaults to the current fiscal year start (month, day)."""
    build_by_name = or_by_name(build)

    @wraps(build)
    def wrapper(day: Column | str, starts: tuple[int, int] | None = None) -> Built:
        return build_by_name(day, starts or current_fiscal_start())

    return wrapper


@_with_default_fiscal_start
def fiscal_year_start(day: Column, starts: tuple[int, int]) -> Column:
    """Return the first day of the fiscal year containing ``day``."""
    return F.make_date(_fiscal_start_year(day, starts), *map(F.lit, starts))


@_with_default_fiscal_start
def fiscal_year_end(day: Column, starts: tuple[int, int]) -> Column:
    """Return the last day of the fiscal year containing ``day``."""
    return F.date_sub(F.add_months(fiscal_year_start(day, starts), 12), 1)


@_with_default_fiscal_start
def fiscal_year(day: Column, starts: tuple[int, int]) -> Column:
    """Return the label of the fiscal year containing ``day``, such as ``2024-2025``."""
    year = _fiscal_start_year(day, starts)
    return F.concat(year.cast("string"), F.lit("-"), (year + 1).cast("string"))


@_with_default_fiscal_start
def week_one_start(day: Column, starts: tuple[int, int]) -> Column:
    """Return the Monday that starts week 1 of the fiscal year containing ``day``."""
    first_friday = F.next_day(F.date_sub(fiscal_year_start(day, starts), 1), "Friday")
    return F.date_sub(first_friday, _DAYS_BEFORE_FIRST_FRIDAY)


@_with_default_fiscal_start
def fiscal_week(day: Column, starts: tuple[int, int]) -> Column:
    """Return the fiscal week of ``day``. Unlike ISO weeks, these go up to 54 and a year may start in week 2."""
    return F.floor(F.datediff(day, week_one_start(day, starts)) / 7) + 1


@_with_default_fiscal_start
def fiscal_columns(day: Column, starts: tuple[int, int]) -> dict[str, Column]:
    """Return the ``financial_year`` and ``week_number`` of ``day`` as a mapping for ``withColumns``."""
    return {
        "financial_year": fiscal_year(day, starts),
        "week_number": fiscal_week(day, starts),
    }


def _fiscal_start_year(day: Column, starts: tuple[int, int]) -> Column:
    """Shift ``day`` so that the fiscal year starts on 1 January, then extract the calendar year."""
    month, day_of_month = starts
    return F.year(F.add_months(F.date_sub(day, day_of_month - 1), 1 - month))
