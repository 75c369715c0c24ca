"""Test the column functions on individual values. The corrupted bytes are synthetic."""

import math
import random
from datetime import UTC, date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from heliolog.functions import angles, text, time_text, times
from heliolog.sources.sites import iana_zones
from tests import plain_logs
from tests.compare import collect_rows


@pytest.fixture
def check(spark):
    def check_cases(function, cases, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        outputs = [
            row[0] for row in collect_rows(input_df.select(function(F.col("value"))))
        ]
        assert dict(zip(cases, outputs, strict=True)) == cases

    return check_cases


def test_parses_numbers(check):
    valid = {"12": 12.0, " 12.\t": 12.0, "-.5": -0.5, "+1.2E1": 12.0, "1e-999": 0.0}
    invalid = dict.fromkeys(
        (None, "", ".", "nan", "1d", "---", "1e999", "0x1p3", "١", "1\n", "1 2")
    )
    check(text.to_number, valid | invalid | {"inf": None})
    check(
        text.to_number_or_infinity,
        valid | invalid | {"-INF": -math.inf, " +Infinity": math.inf},
    )
    check(
        text.to_whole_number, {" +7 ": 7, "1.0": None, "1e3": None, "2147483648": None}
    )


def test_splits_arbitrary_bytes_into_lines(check):
    rng = random.Random(5)
    valid_utf8 = [
        char.encode() for char in "a01\r\n\x1b\x00é😀\N{BOM}\N{REPLACEMENT CHARACTER}"
    ]
    invalid_utf8 = [
        bytes([byte]) for byte in b"\x80\xa0\xbd\xbf\xc0\xc3\xe0\xed\xef\xf0\xf4\xff"
    ]
    file_contents = {
        b"".join(rng.choices(valid_utf8 + invalid_utf8, k=rng.randrange(12)))
        for _ in range(3_000)
    }
    cases = {raw: plain_logs.read_lines({"file_bytes": raw}) for raw in file_contents}
    check(text.split_lines, cases, "binary")


def test_long_strings_are_not_truncated(check):
    long_text = "x " * 200_000 + "x"
    check(text.split_lines, {f"{long_text}\r\nb".encode(): [long_text, "b"]}, "binary")
    check(text.split_quoted, {f'a,"{long_text},",b': ["a", f"{long_text},", "b"]})
    check(text.comma_tokens, {f" {long_text} ,, b": [long_text, "b"]})


def test_splits_quoted_fields(check):
    cases = {
        '"a, b",1,': ["a, b", "1", ""],
        ',"",x': ["", "", "x"],
        '"cut, o': ['"cut', " o"],
    }
    check(
        text.split_quoted, cases | {"a,,b": ["a", "", "b"], '1,"a, b"': ["1", "a, b"]}
    )


@pytest.mark.parametrize(
    ("rule", "names"),
    [
        (
            text.LOGGER_NAMING,
            {
                " Coolant Flow Rate (L/min) ": "coolant_flow_rate_l_min",
                "Phase Angle (°)": "phase_angle",
                "PM2.5 CH1": "pm25_ch1",
                "(°) x": "_x",
                "Date/Time": "wall_time",
            },
        ),
        (
            text.WEATHER_NAMING,
            {
                "10 min AVG": "_10_min_avg",
                "PM2.5 CH1": "pm2_5_ch1",
                "CO₂": "co",
                "Time": "wall_time",
            },
        ),
    ],
)
def test_normalizes_header_names(check, rule, names):
    check(rule.of_column, names)
    assert {header: rule.of_text(header) for header in names} == names


def test_parses_datetimes(check):
    cases = {
        "03/04/2024 12:05 AM": datetime(2024, 3, 4, 0, 5),
        "13/4/2024T12:05:09.999 PM": datetime(2024, 4, 13, 12, 5, 9),
        " 2024-03-10 2:30 ": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 1:30 PM\t": datetime(2024, 3, 10, 13, 30),
        **dict.fromkeys(
            ("2/30/2024 1:00", "2024-03-10", "1/1/2024 13:00 PM", "0/5/2024 1:00")
        ),
    }
    check(time_text.parse_date_time, cases)
    day_first_cases = {
        "03/04/2024 1:05": datetime(2024, 4, 3, 1, 5),
        "4/13/2024 1:05": None,
    }
    check(partial(time_text.parse_date_time, day_first=True), day_first_cases)


def test_parses_long_dates(check):
    cases = {
        "Sunday, November 3, 2024 1:30 AM EDT": datetime(2024, 11, 3, 1, 30),
        "Sunday, November 3, 2024 1:30 AM EST": datetime(2024, 11, 3, 1, 30),
        " Monday, June 3, 2024 12:05 PM GMT+5:30 ": datetime(2024, 6, 3, 12, 5),
        "Monday, June 31, 2024 1:05 PM EDT": None,
        "Monday, June 3, 2024 1:05 PM": None,
        "Monday, June 3, 2024 1:05 P": None,
    }
    check(time_text.parse_long_date, cases)


def test_parses_and_formats_timestamps(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    check(
        time_text.parse_stamp,
        {" 2024-03-10-02-30-00 ": dst_gap_time, "2024-03-10-02-30": None},
    )
    check(
        partial(time_text.parse_stamp, seconds_optional=True),
        {"2024-03-10-02-30": dst_gap_time},
    )
    check(
        time_text.format_stamp, {dst_gap_time: "2024-03-10-02-30-00"}, "timestamp_ntz"
    )
    check(
        time_text.format_iso,
        {datetime(2024, 1, 1): "2024-01-01T00:00:00"},
        "timestamp_ntz",
    )


def test_resolves_dst_overlaps_and_gaps(check):
    cases = {
        datetime(2024, 11, 3, 1, 30): datetime(2024, 11, 3, 5, 30, tzinfo=UTC),
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 7, 30, tzinfo=UTC),
    }
    check(
        lambda time: times.to_instant(time, F.lit("America/New_York")),
        cases,
        "timestamp_ntz",
    )


def test_floors_pre_epoch_timestamps(check):
    instant = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    check(times.utc_date, {instant: date(1969, 12, 31)}, "timestamp")
    kolkata_cases = {instant: datetime(1970, 1, 1, 5, 29, 59)}
    check(
        lambda ts: times.to_wall_time(ts, F.lit("Asia/Kolkata")),
        kolkata_cases,
        "timestamp",
    )


def test_converts_to_all_supported_time_zones(check):
    cases = dict.fromkeys(iana_zones(), True)
    check(lambda zone: times.to_wall_time(F.now(), zone).isNotNull(), cases)


def test_angle_wrapping_and_signed_difference(check):
    check(
        angles.wrap,
        {450.0: 90.0, 360.0: 0.0, -90.0: 270.0, -1e-20: 0.0, None: None},
        "double",
    )
    differences_from_350 = {10.0: 20.0, 170.0: -180.0, 340.0: -10.0}
    check(
        lambda end: angles.signed_angle_difference(F.lit(350.0), end),
        differences_from_350,
        "double",
    )
