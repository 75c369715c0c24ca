"""Decode the commands that hosts sent to their trackers.

A command is a class number and comma-separated arguments. Over wifi it is text, such as
`0,41.25,133.10`. Over a serial link it is the bytes `abab`, a class byte, a length byte and the
arguments. All transformations here are row-wise, support both batch and streaming DataFrames, and
do not deduplicate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.functions.text import (
    comma_tokens,
    decode_utf8,
    string_array_literal,
    to_number,
    map_values,
)
from heliolog.functions.time_text import format_iso
from heliolog.functions.times import HOUR_S, to_wall_time, utc_offset_s
from heliolog.operators.columns import evaluate_once
from heliolog.sources.sites import with_site_columns
from heliolog.tracker.device import COMMAND_KINDS, MAX_ELEVATION, MODE_BY_LETTER

COMMAND_COLUMNS = ("command_id", "site_id", "ts")

_FRAME_MARKER = "abab"
_MAX_ARGUMENTS = 2


def decode(commands: DataFrame) -> DataFrame:
    """Decode text and serial commands into typed rows.

    `kind` is the class name, or the reason parsing failed: `invalid` for text, and `no_marker`,
    `bad_class` or `truncated` for a serial frame. `letter`, `elevation` and `azimuth` are null
    where the kind has no such argument. Angles are neither capped nor validated.
    """
    kind = F.col("kind")
    first_arg = F.get("arguments", 0)
    second_arg = F.get("arguments", 1)
    elevation = F.when(kind.isin("target", "set_elevation"), first_arg)
    azimuth = F.when(kind == "target", second_arg).when(
        kind == "set_azimuth", first_arg
    )
    return _parse_commands(commands).select(
        *COMMAND_COLUMNS,
        "class_no",
        "kind",
        F.when(kind == "menu", F.substring(first_arg, 1, 1)).alias("letter"),
        to_number(elevation).alias("elevation"),
        to_number(azimuth).alias("azimuth"),
        (F.size("arguments") > _MAX_ARGUMENTS).alias("too_many_tokens"),
        first_arg.alias("first_argument"),
    )


def is_complete_target() -> Column:
    """Return whether a decoded command is a target command with both angles present."""
    return (
        (F.col("kind") == "target") & F.isnotnull("elevation") & F.isnotnull("azimuth")
    )


def capped_elevation() -> Column:
    """Cap a decoded command's `elevation` at `MAX_ELEVATION`. There is no lower limit."""
    sent_elevation = F.col("elevation")
    return (
        F.when(sent_elevation > MAX_ELEVATION, MAX_ELEVATION)
        .otherwise(sent_elevation)
        .alias("elevation")
    )


def selected_mode() -> Column:
    """Return the `tracker_mode` that a decoded command selects, or null if it selects none."""
    return map_values(F.col("letter"), MODE_BY_LETTER).alias("tracker_mode")


def get_capped_targets(decoded: DataFrame) -> DataFrame:
    """Return all target commands, complete or not, with their original and capped elevation."""
    return decoded.filter(F.col("kind") == "target").select(
        *COMMAND_COLUMNS,
        F.col("elevation").alias("sent_elevation"),
        capped_elevation(),
        "azimuth",
        F.coalesce(F.col("elevation") > MAX_ELEVATION, F.lit(False)).alias("capped"),
    )


def targets(decoded: DataFrame) -> DataFrame:
    """Return the complete target commands with their capped `elevation` and their `azimuth`."""
    return decoded.filter(is_complete_target()).select(
        *COMMAND_COLUMNS, capped_elevation(), "azimuth"
    )


def get_mode_commands(decoded: DataFrame) -> DataFrame:
    """Return the menu commands that select a mode, with their `letter` and `tracker_mode`."""
    mode_commands = decoded.filter(F.col("letter").isin(*MODE_BY_LETTER))
    return mode_commands.select(*COMMAND_COLUMNS, "letter", selected_mode())


def get_heartbeats(decoded: DataFrame) -> DataFrame:
    """Return the site and timestamp of each heartbeat."""
    return decoded.filter(F.col("kind") == "heartbeat").select("site_id", "ts")


def validate_calibrations(decoded: DataFrame) -> DataFrame:
    """Validate manually entered calibration angles.

    `verdict` is `ok` (0 to 360 inclusive), `out_of_range` or `not_a_number`.
    """
    axis = map_values(
        F.col("kind"), {"set_azimuth": "azimuth", "set_elevation": "elevation"}
    )
    angle = F.col("angle")
    verdict = (
        F.when(angle.isNull(), "not_a_number")
        .when(angle.between(0, 360), "ok")
        .otherwise("out_of_range")
    )
    return (
        decoded.filter(axis.isNotNull())
        .select(
            *COMMAND_COLUMNS,
            axis.alias("axis"),
            F.col("first_argument").alias("entered"),
            F.coalesce("azimuth", "elevation").alias("angle"),
        )
        .withColumn("verdict", verdict)
    )


def get_local_times(commands: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each command's local time fields, all null if its site has no time zone."""
    ts = F.col("ts")
    zone = F.col("time_zone")
    wall_time = F.col("wall_time")
    with_zone = with_site_columns(commands.select(*COMMAND_COLUMNS), sites, "time_zone")
    return with_zone.withColumn("wall_time", to_wall_time(ts, zone)).select(
        "command_id",
        "site_id",
        wall_time,
        format_iso(wall_time).alias("iso_text"),
        F.dayofyear(wall_time).alias("day_of_year"),
        F.hour(wall_time).alias("clock_hour"),
        F.minute(wall_time).alias("clock_minute"),
        F.second(wall_time).alias("clock_second"),
        F.rint(utc_offset_s(ts, zone) / HOUR_S).cast("int").alias("utc_offset_hours"),
    )


def _parse_commands(commands: DataFrame) -> DataFrame:
    """Parse text and serial commands into `class_no`, `kind` and an array of `arguments`."""
    is_text = F.isnotnull("wire_text")
    tokenized = evaluate_once(
        commands,
        tokens=comma_tokens(F.col("wire_text")),
        frame=_bytes_after_marker(F.col("wire_bytes")),
    )

    first_token = F.get("tokens", 0)
    text_class = F.when(first_token.rlike(r"\A[0-9]{1,9}\z"), first_token.cast("int"))

    class_byte = _byte_at(F.col("frame"), 1)
    length = _byte_at(F.col("frame"), 2)
    frame_error = (
        F.when(F.isnull("frame"), "no_marker")
        .when(class_byte >= len(COMMAND_KINDS), "bad_class")
        .when(F.length("frame") < length + 2, "truncated")
    )
    payload = decode_utf8(F.substring("frame", 3, length))

    classified = evaluate_once(
        tokenized,
        class_no=F.when(is_text, text_class).when(frame_error.isNull(), class_byte),
    )
    class_name = F.get(
        string_array_literal(COMMAND_KINDS),
        F.least("class_no", F.lit(len(COMMAND_KINDS) - 1)),
    )
    kind = (
        F.when(F.isnotnull("class_no"), class_name)
        .when(is_text, "invalid")
        .otherwise(frame_error)
    )
    text_arguments = F.slice("tokens", 2, F.size("tokens"))
    return evaluate_once(
        classified.withColumn("kind", kind),
        arguments=F.when(is_text, text_arguments).otherwise(comma_tokens(payload)),
    )


def _bytes_after_marker(raw: Column) -> Column:
    """Return the bytes after the first frame marker, or null if there is no marker."""
    # Latin-1 decodes one character per byte, so character offsets equal byte offsets.
    start = F.instr(F.decode(raw, "ISO-8859-1"), _FRAME_MARKER)
    return F.when(start > 0, F.substr(raw, start + len(_FRAME_MARKER)))


def _byte_at(raw: Column, position: int) -> Column:
    """Return the unsigned byte at the 1-based `position`, or 0 if that is past the end."""
    return F.ascii(F.decode(F.substring(raw, position, 1), "ISO-8859-1"))
