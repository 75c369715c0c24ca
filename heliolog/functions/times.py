"""Arithmetic on wall-clock times (TIMESTAMP_NTZ) and instants (TIMESTAMP).

Spark's `date_trunc`, `date_format` and casts convert through the session time zone, which shifts
wall-clock times that fall in a DST gap. These functions use epoch arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
MICROS_PER_S = 1_000_000


def _wall_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def floor_to(value: Column, step: Column | int) -> Column:
    """Round the integer `value` down to a multiple of `step`."""
    return value - F.pmod(value, step)


def seconds_to_interval(seconds: Column | int) -> Column:
    """Convert an integer number of seconds to an interval."""
    return F.lit(seconds).cast("interval second")


def to_wall_seconds(wall_time: Column) -> Column:
    """Convert a wall-clock time to seconds since 1970-01-01 00:00 on the same clock."""
    return (wall_time - _wall_epoch()).cast("long")


def from_wall_seconds(seconds: Column) -> Column:
    """Convert seconds to a wall-clock time. This is the inverse of `to_wall_seconds`."""
    return _wall_epoch() + seconds_to_interval(seconds)


def wall_seconds_between(start: Column, end: Column) -> Column:
    """Return the difference between two wall-clock times in whole seconds."""
    return (end - start).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the difference between two instants in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_S


def floor_wall_time(wall_time: Column, step_s: int) -> Column:
    """Truncate `wall_time` to the start of its `step_s`-second bucket, such as a minute or hour."""
    return from_wall_seconds(floor_to(to_wall_seconds(wall_time), step_s))


def floor_instant(ts: Column, step_micros: Column | int) -> Column:
    """Truncate `ts` to the start of its epoch-aligned bucket of `step_micros` microseconds."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), step_micros))


def wall_date() -> Column:
    """Return the date of the `wall_time` column, aliased as `wall_date`."""
    return F.col("wall_time").cast("date").alias("wall_date")


def utc_date(ts: Column) -> Column:
    """Return the UTC date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY_S).cast("int"))


def utc_offset_s(ts: Column, zone: Column) -> Column:
    """Return the UTC offset (local time minus UTC) of `zone` at `ts` in seconds, including DST."""
    return F.unix_seconds(F.from_utc_timestamp(ts, zone)) - F.unix_seconds(ts)


def to_wall_time(ts: Column, zone: Column) -> Column:
    """Convert an instant to the wall-clock time in `zone`, truncated to whole seconds."""
    return from_wall_seconds(F.unix_seconds(F.from_utc_timestamp(ts, zone)))


def to_instant(wall_time: Column, zone: Column) -> Column:
    """Convert a wall-clock time in `zone` to an instant.

    An ambiguous time (DST overlap) resolves to the earlier instant, and a nonexistent time
    (DST gap) shifts forward by the length of the gap.
    """
    return F.to_utc_timestamp(F.timestamp_seconds(to_wall_seconds(wall_time)), zone)
