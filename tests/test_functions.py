"""Tests for column functions: dates, IDs, subjects, punch lists and the fiscal calendar. Malformed inputs are synthetic."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftledger.functions import dates, punches, text
from shiftledger.functions.columns import row_fingerprint, row_hash


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Yield a helper asserting that a function maps each key of ``cases`` to its value, with ANSI mode on and off."""

    def check_cases(function, cases):
        input_df = spark.createDataFrame(pa.table({"value": list(cases)}))
        assert (
            dict(
                zip(
                    cases,
                    input_df.select(function(F.col("value"))).toArrow()[0].to_pylist(),
                )
            )
            == cases
        )

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield check_cases
    spark.conf.unset("spark.sql.ansi.enabled")


def test_strip_date_prefix_removes_text_before_first_digit(check):
    check(
        dates.strip_date_prefix,
        {"Mon 08/04/24": "08/04/24", "8/4/24 x": "8/4/24 x", "Total": "", None: None},
    )


def test_parse_short_date(check):
    valid = {
        "Mon 08/04/24": date(2024, 4, 8),
        "8/4/24": date(2024, 4, 8),
        "Thu\n29/02/24": date(2024, 2, 29),
        "29/02/00": date(2000, 2, 29),
        "01/01/68": date(2068, 1, 1),
        "01/01/69": date(1969, 1, 1),
    }
    invalid = [
        None,
        "",
        "Total",
        "31/02/24",
        "08/04/2024",
        "008/04/24",
        "0/1/25",
        "1/13/25",
        "8/4/24\n",
        "٨/٤/٢٤",
    ]
    check(dates.parse_short_date, valid | dict.fromkeys(invalid))


def test_parse_action_time_and_day(check):
    valid = {
        "09 Apr 2024, 10:15:00": datetime(2024, 4, 9, 10, 15),
        "9 APR 2024, 9:5:7": datetime(2024, 4, 9, 9, 5, 7),
        # This time falls in a DST gap in the session time zone.
        "30 mar 2025, 01:30:00": datetime(2025, 3, 30, 1, 30),
        "1 Jan 1500, 00:00:00": datetime(1500, 1, 1),
    }
    invalid = [
        None,
        "unknown",
        "9 April 2024, 09:05:00",
        "31 Apr 2024, 09:05:00",
        "9 Abc 2024, 09:05:00",
    ]
    invalid += [
        "9 Apr 2024, 24:00:00",
        "9 Apr 2024, 09:05:60",
        "9 Apr 2024, 09:05",
        " 9 Apr 2024, 09:05:00",
    ]
    invalid += ["29 Feb 1500, 00:00:00", "0 Apr 2024, 09:05:00"]
    check(dates.parse_action_time, valid | dict.fromkeys(invalid))
    check(
        dates.parse_action_day,
        {value: timestamp.date() for value, timestamp in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_fiscal_calendar_at_year_boundaries(check):
    weeks = {
        date(2024, 4, 5): ("2023-2024", 54),
        date(2024, 4, 6): ("2024-2025", 1),
        date(2024, 4, 8): ("2024-2025", 2),
        date(2025, 1, 1): ("2024-2025", 40),
        date(2025, 4, 5): ("2024-2025", 53),
        date(2025, 4, 6): ("2025-2026", 1),
        date(2026, 4, 6): ("2026-2027", 2),
        None: (None, None),
    }
    check(dates.fiscal_year, {day: year for day, (year, _) in weeks.items()})
    check(dates.fiscal_week, {day: week for day, (_, week) in weeks.items()})
    check(
        dates.fiscal_year_end,
        {date(2024, 4, 5): date(2024, 4, 5), date(2024, 4, 6): date(2025, 4, 5)},
    )


def test_fiscal_week_matches_reference_over_100_years(check):
    weeks, day, week = {}, date(1969, 4, 6), 0
    while day.year < 2069:
        if (day.month, day.day) == (4, 6):
            week = 1 if day.weekday() > 4 else 2
        elif day.weekday() == 0:
            week += 1
        weeks[day] = week
        day += timedelta(days=1)
    check(dates.fiscal_week, weeks)


def test_fiscal_year_supports_custom_start_date(check):
    years = {date(2025, 6, 30): "2024-2025", date(2025, 7, 1): "2025-2026"}
    check(lambda col: dates.fiscal_year(col, starts=(7, 1)), years)


def test_date_converts_to_iso_string_and_midnight_timestamp(check):
    check(dates.iso_date, {date(2024, 4, 8): "2024-04-08", None: None})
    check(dates.at_midnight, {date(2024, 4, 8): datetime(2024, 4, 8), None: None})


def test_split_subject(check):
    cases = {
        "A B [007]": ("A B", 7),
        "A [1] [2]": ("A [1]", 2),
        " [5]": ("", 5),
        f"A [{2**63}]": ("A", None),
        **dict.fromkeys(
            [
                None,
                "System",
                "A[5]",
                "A [5] ",
                "A [-5]",
                "A\nB [5]",
                "A [5]\n",
                "A [٥]",
            ],
            (None, None),
        ),
    }
    for index, name in enumerate(["subject_name", "cascade_id"]):
        check(
            lambda col: text.split_subject(col)[name],
            {value: parts[index] for value, parts in cases.items()},
        )


def test_coerce_id(check):
    valid = {
        "007": 7,
        " 12 ": 12,
        "12.0": 12,
        "12.": 12,
        "1e3": 1000,
        "120E-1": 12,
        "+.5e1": 5,
        "-3": -3,
        "-0": 0,
    }
    edge_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "0e999999999999": 0,
        "0" * 50 + "1": 1,
    }
    invalid = [
        None,
        "",
        ".",
        "e3",
        "temp",
        "12.5",
        "1e-1",
        "1 2",
        "\t7",
        "NaN",
        "0x10",
        "1d",
        "٧",
        str(2**63),
        "1e19",
    ]
    check(
        text.coerce_id,
        valid
        | edge_cases
        | dict.fromkeys([*invalid, "7." + "0" * 40 + "1", "1e999999999999"]),
    )


def test_punch_lists_are_normalized_but_not_validated(check):
    cases = {
        "08:00Â\xa017:00": "0800 1700",
        "08:00Â17:00": "08001700",
        "08:00 : 17:00": "0800  1700",
        "\u2003 8:5\x1f\x8525:00\n": "85 2500",
        "08:00\u200b17:00": "0800\u200b1700",
        "Â\xa0": "",
        None: None,
    }
    check(lambda col: text.normalize_punches(text.strip_mojibake(col)), cases)


def test_whitespace_handling_matches_python_split(check):
    values = [
        f"a{chr(codepoint)}b"
        for codepoint in [*range(0x3100), 0xFEFF]
        if chr(codepoint) != ":"
    ]
    check(text.normalize_punches, {value: " ".join(value.split()) for value in values})


def test_name_normalization(check):
    check(text.comparable_name, {"  ÉVA   Ő ": "éva ő", "A\tB": "a\tb", None: None})


def test_punch_arithmetic(check):
    def to_deltas(col):
        return punches.punch_steps(punches.valid_punches(col).cast("array<bigint>"))

    check(
        to_deltas,
        {
            "2200 0600": [1320, 480],
            "0800 2400 805 0800": [480, 0],
            "----": [],
            None: None,
        },
    )
    check(
        lambda col: punches.worked_minutes(to_deltas(col)),
        {"0800 1200 1230 1700": 510, "0800 1200 1230": 240, "": 0},
    )
    check(
        lambda col: punches.breaks(to_deltas(col)),
        {"0800 1200 1230 1700": [30], "0800 1200 1230": [], "": []},
    )
    check(
        lambda col: punches.double_punches(to_deltas(col)),
        {"0000 0001": 1, "2359 x 0000 0000 0002": 2, "0001": 0},
    )


def test_punch_delta_uses_shortest_distance_across_midnight(check):
    check(
        lambda col: punches.punch_delta_minutes(F.lit("2350"), col),
        {"0010": 20, "2340": -10, "1149": 719, "1150": -720},
    )


def test_row_fingerprint_preserves_nulls_and_microseconds(spark):
    timestamp = "2025-01-01T00:00:00.000007"
    df = spark.sql(
        f"select string(null) as `a.b`, timestamp_ntz'{timestamp}' as local, timestamp_ltz'{timestamp}' as zoned"
    )
    fingerprint = df.select(row_fingerprint(df.columns)).first()[0]
    assert json.loads(fingerprint) == {
        "a.b": None,
        "local": timestamp,
        "zoned": f"{timestamp}Z",
    }


def test_row_hash_distinguishes_null_positions(spark):
    df = spark.createDataFrame(pa.table({"a": ["x", None], "b": [None, "x"]}))
    assert df.select(row_hash(df.columns)).distinct().count() == 2
