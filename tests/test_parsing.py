"""Tests for parsing, date and text column expressions on valid and malformed input."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from closemark.functions import dates, parsing, text
from tests.builders import INF, NAN, frame, utc
from tests.helpers import assert_same_rows, settings


def assert_maps(spark, column_fn, expected, data_type="string"):
    df = frame(spark, f"value {data_type}", [(value,) for value in expected])
    assert_same_rows(df.select("value", column_fn(F.col("value"))), expected.items())


def test_parses_integers(spark):
    valid = {"12": 12, "+12": 12, "0012": 12, " -12\t": -12, str(2**63 - 1): 2**63 - 1}
    invalid = [
        None,
        "",
        " ",
        "12.0",
        "2e3",
        "1,000",
        "４００",
        "0x10",
        "12L",
        str(2**63),
        "1" * 5000 + "x",
    ]
    assert_maps(spark, parsing.parse_whole_number, valid | dict.fromkeys(invalid))


def test_parses_decimals(spark):
    valid = {
        "1.5": 1.5,
        " 4120e-2 ": 41.2,
        ".5": 0.5,
        "5.": 5.0,
        "-0": 0.0,
        "nAn": NAN,
        "INF": INF,
        "-Infinity": -INF,
    }
    invalid = [
        None,
        "",
        ".",
        "$50",
        "€1.5",
        "1,5",
        "--",
        "1e",
        "1d",
        "9" * 5000 + " (remark)",
    ]
    assert_maps(spark, parsing.parse_decimal, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parses_timestamps_as_utc_unless_offset_is_given(spark, zone):
    valid = {
        "2026-03-05 10:00:00": utc(2026, 3, 5, 10),
        "2026-03-08 02:30:00": utc(2026, 3, 8, 2, 30),
        " 2026-03-05\n": utc(2026, 3, 5),
        "2026-03-05 10:00": utc(2026, 3, 5, 10),
        "2026-03-05T10:00:00.25Z": utc(2026, 3, 5, 10, 0, 0, 250_000),
        "2026-03-05T23:30:00-05:00": utc(2026, 3, 6, 4, 30),
        "2026-03-05T10:00+09:00": utc(2026, 3, 5, 1),
    }
    invalid = [
        None,
        "",
        "not-a-date",
        "2026-13-40",
        "2026-02-30",
        "2026-03-05 25:61:00",
        "05/03/2026",
        "2026",
        "10:00:00",
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_maps(spark, parsing.parse_timestamp, valid | dict.fromkeys(invalid))


def test_parses_dates(spark):
    invalid = [
        None,
        " 2026-03-05",
        "2026-03-05\n",
        "2026-02-29",
        "26-03-05",
        "0000-01-01",
        "2026-03-05 10:00:00",
    ]
    assert_maps(
        spark,
        parsing.parse_date,
        {"2026-3-5": date(2026, 3, 5), **dict.fromkeys(invalid)},
    )
    invalid = [None, "20260229", "2026035", "2026-03-05"]
    assert_maps(
        spark,
        parsing.parse_compact_date,
        {"20240229": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_date_truncation_uses_utc(spark):
    end_of_day = utc(2026, 3, 5, 23, 59, 59, 999_999)
    pre_epoch = utc(1969, 12, 31, 23, 59, 59, 500_000)
    assert_maps(
        spark,
        dates.utc_date,
        {end_of_day: date(2026, 3, 5), pre_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    assert_maps(
        spark,
        dates.utc_hour_start,
        {end_of_day: utc(2026, 3, 5, 23), pre_epoch: utc(1969, 12, 31, 23)},
        "timestamp",
    )
    week_starts = {
        date(2026, 1, 4): date(2025, 12, 29),
        date(2026, 1, 5): date(2026, 1, 5),
    }
    assert_maps(spark, dates.week_start, week_starts, "date")


def test_extracts_first_csv_field(spark):
    fields = {
        "a,b": "a",
        '"a, b",c': "a, b",
        '"say ""a"""': 'say "a"',
        ",b": "",
        'a"b,c': 'a"b',
        '"open,': "open,",
    }
    assert_maps(spark, text.first_csv_field, fields)


def test_strips_unicode_whitespace(spark):
    assert_maps(
        spark,
        text.strip_white_space,
        {"\t\N{NO-BREAK SPACE}a b\N{IDEOGRAPHIC SPACE}\r\n": "a b", " ": ""},
    )
