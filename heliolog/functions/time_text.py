"""Parsers and formatters for the wall-clock timestamp formats that instruments use.

Parsers truncate to whole seconds, and return null for unrecognized formats and invalid timestamps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliolog.functions.text import string_array_literal, trimmed, full_match_pattern
from heliolog.functions.times import HOUR_S, seconds_to_interval

_MONTHS = (
    "January February March April May June July August September October November December"
).split()

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_SLASH_DATE = rf"\d\d?/\d\d?/{_YEAR}"
_MINUTES_SECONDS = r":[0-5]\d(?::[0-5]\d(?:\.\d++)?)?"
_TIME_12H = rf"(?:0?[1-9]|1[0-2]){_MINUTES_SECONDS} [AP]M"
_TIME_24H = rf"(?:[01]?\d|2[0-3]){_MINUTES_SECONDS}"

_DATE_TIME = full_match_pattern(
    rf"(?:{_ISO_DATE}|{_SLASH_DATE})[ T](?:{_TIME_24H}|{_TIME_12H})"
)
_LONG_DATE = full_match_pattern(
    r"(?:Mon|Tues|Wednes|Thurs|Fri|Satur|Sun)day, "
    rf"({'|'.join(_MONTHS)}) (\d\d?), ({_YEAR}) ({_TIME_12H}) [A-Za-z0-9:+-]++"
)


def _parse_year_first(text: Column) -> Column:
    """Parse `year-month-day time`, assuming the time part has already been validated."""
    hour_normalized = F.regexp_replace(text, r"[ T]12(?=:.*M\z)", " 0")
    stripped = F.regexp_replace(hour_normalized, r"\.\d++| [AP]M", "")
    pm_offset_s = F.when(text.endswith("PM"), 12 * HOUR_S).otherwise(0)
    return stripped.try_cast("timestamp_ntz") + seconds_to_interval(pm_offset_s)


def parse_date_time(text: Column, day_first: bool = False) -> Column:
    """Parse an ISO or slash-separated date followed by a 12- or 24-hour time.

    A slash-separated date is parsed month-first unless its first number cannot be a month. With
    `day_first` it is always parsed day-first.
    """
    valid_text = F.when(text.rlike(_DATE_TIME), trimmed(text))
    if not day_first:
        valid_text = F.regexp_replace(
            valid_text, r"\A(0?\d|1[0-2])/(\d+)/(\d+)", "$3-$1-$2"
        )
    return _parse_year_first(
        F.regexp_replace(valid_text, r"\A(\d+)/(\d+)/(\d+)", "$3-$2-$1")
    )


def parse_long_date(text: Column) -> Column:
    """Reads `Monday, June 3, 2024 1:05 PM EDT`, keeping the wall time and ignoring the zone."""
    month = F.array_position(
        string_array_literal(_MONTHS), F.regexp_extract(text, r", (\w+)", 1)
    )
    year_first = F.concat_ws(
        "-",
        F.regexp_extract(text, r"\d{4}", 0),
        month.cast("string"),
        F.regexp_replace(text, _LONG_DATE, "$2 $4"),
    )
    return F.when(text.rlike(_LONG_DATE), _parse_year_first(year_first))


def parse_stamp(text: Column, seconds_optional: bool = False) -> Column:
    """Parse the tracker host's `yyyy-MM-dd-HH-mm-ss` timestamp format."""
    seconds_pattern = r"(?:-[0-5]\d)?" if seconds_optional else r"-[0-5]\d"
    pattern = full_match_pattern(
        rf"{_ISO_DATE}-(?:[01]\d|2[0-3])-[0-5]\d{seconds_pattern}"
    )
    stamp = trimmed(text)
    iso_text = F.concat_ws(
        " ", F.substring(stamp, 1, 10), F.translate(F.substring(stamp, 12, 8), "-", ":")
    )
    return F.when(text.rlike(pattern), iso_text).try_cast("timestamp_ntz")


def format_stamp(wall_time: Column) -> Column:
    """Format a wall-clock time as `yyyy-MM-dd-HH-mm-ss`."""
    return F.translate(wall_time.cast("string"), " :", "--")


def format_iso(wall_time: Column) -> Column:
    """Format a wall-clock time as `yyyy-MM-ddTHH:mm:ss`."""
    return F.translate(wall_time.cast("string"), " ", "T")
